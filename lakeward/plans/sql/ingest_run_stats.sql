WITH runs AS (
    SELECT
        status,
        timezone('Europe/Madrid', created_at)::DATE AS run_day,
        source_prefix <> '' AND row_number() OVER (PARTITION BY source_prefix ORDER BY created_at, run_id) > 1 AS retry,
        CASE WHEN started_at >= created_at THEN (epoch_us(started_at) - epoch_us(created_at)) / 1e6 END AS wait,
        CASE WHEN ended_at >= started_at AND status = 'SUCCESS'
            THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS duration
    FROM ingest_runs
)
SELECT
    run_day,
    count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILURE') AS failed,
    count(*) FILTER (retry) AS retries,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS wait_p50,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 95 + 99) // 100] AS wait_p95,
    list(duration ORDER BY duration NULLS LAST)[(count(duration) * 50 + 99) // 100] AS duration_p50,
    max(duration) AS duration_max
FROM runs
GROUP BY run_day
