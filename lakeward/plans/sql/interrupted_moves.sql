-- uses: batch_files, bronze_files
WITH sources AS (
    SELECT *, count(*) OVER batch AS files, sum(size) OVER batch AS bytes
    FROM batch_files
    WINDOW batch AS (PARTITION BY source_prefix)
), copies AS (
    SELECT *, regexp_extract(object_key, '^data/..../../../[^/]*_[0-9a-f]{6}/') AS dest_prefix FROM bronze_files
)
SELECT
    source_prefix,
    dest_prefix,
    files,
    count(*) AS copied_files,
    (bytes - sum(s.size))::BIGINT AS missing_bytes,
    CASE WHEN count(*) = files THEN 'complete' ELSE 'partial' END AS state
FROM sources s
JOIN copies c
    ON dest_prefix[:-8] = strftime(s.bronze_day, 'data/%Y/%m/%d/') || batch_name || '_'
    AND c.object_key = dest_prefix || relative_key AND c.body = s.body
GROUP BY source_prefix, dest_prefix, files, bytes
