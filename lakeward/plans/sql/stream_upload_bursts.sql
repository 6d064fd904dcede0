-- uses: folder_uploads
WITH uploads AS (
    SELECT *, regexp_extract(object_key, '^uploads/[^/]+/') AS top_folder FROM folder_uploads WHERE top_folder <> ''
), pauses AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY top_folder ORDER BY event_time) AS pause
    FROM uploads
)
SELECT
    top_folder,
    min(event_time) AS burst_start,
    max(event_time) AS burst_end,
    count(*) AS files,
    coalesce(sum(size), 0)::BIGINT AS bytes,
    bool_or(name = 'intrinsics.json') AS has_marker
FROM (SELECT *, count(*) FILTER (pause > 300e6) OVER (PARTITION BY top_folder ORDER BY event_time) AS burst FROM pauses)
GROUP BY top_folder, burst
