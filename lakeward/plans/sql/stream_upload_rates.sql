-- uses: file_events
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
    count(*) FILTER (event_type = 'created') AS created_files,
    count(*) FILTER (event_type = 'removed') AS removed_files,
    coalesce(sum(size) FILTER (event_type = 'created'), 0)::BIGINT AS created_bytes,
    count(*) FILTER (event_type = 'created' AND name = 'intrinsics.json') AS markers,
    count(*) FILTER (queued_at > event_time + INTERVAL 10 MINUTE) AS late_events
FROM file_events
WHERE starts_with(object_key, 'uploads/')
GROUP BY hour_start
