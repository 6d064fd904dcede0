-- Each successful move with its duration and what had been uploaded by its start.
WITH moves AS (
    SELECT run_id, created_at, source_prefix, started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM ingest_runs
    WHERE status = 'SUCCESS' AND ends_with(source_prefix, '/') AND ended_at >= started_at
), sizes AS (
    SELECT run_id, object_key, max(size) AS size
    FROM moves JOIN upload_events ON starts_with(object_key, source_prefix) AND event_time <= started_at
    WHERE event_type = 'created' AND NOT ends_with(object_key, '/')
    GROUP BY ALL
)
SELECT run_id, count(object_key) AS files, coalesce(sum(size), 0)::BIGINT AS bytes,
    seconds AS actual_seconds, created_at
FROM moves LEFT JOIN sizes USING (run_id)
GROUP BY ALL
