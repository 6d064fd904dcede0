-- uses: upload_files, time_texts=run_time_texts, times
WITH latest AS (
    SELECT * FROM ingest_runs
    QUALIFY coalesce(source_prefix, '') = ''
        OR row_number() OVER (PARTITION BY source_prefix ORDER BY created_at DESC, run_id DESC) = 1
), retried AS (
    SELECT
        run_id,
        source_prefix,
        CASE WHEN coalesce(marker_time, '') = '' THEN TIMESTAMPTZ '2025-04-07 00:00:00+00' ELSE iso_time END AS dated,
        CASE
            WHEN coalesce(source_prefix, '') = '' THEN 'no_prefix'
            WHEN dated IS NULL OR year(timezone('Europe/Madrid', dated)) NOT BETWEEN 1 AND 9999 THEN 'bad_time'
        END AS refusal
    FROM latest
    LEFT JOIN times ON text = marker_time
    WHERE status = 'FAILURE'
), owned AS (
    SELECT run_id, size
    FROM upload_files
    JOIN retried ON refusal IS NULL AND starts_with(object_key, source_prefix)
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY length(source_prefix)) = 1
)
SELECT
    run_id,
    source_prefix,
    coalesce(refusal, CASE WHEN count(size) = 0 THEN 'empty' ELSE 'moved' END) AS outcome,
    CASE WHEN refusal IS NULL THEN timezone('Europe/Madrid', dated)::DATE END AS bronze_day,
    count(size) AS files,
    coalesce(sum(size), 0)::BIGINT AS bytes
FROM retried
LEFT JOIN owned USING (run_id)
GROUP BY run_id, source_prefix, refusal, dated
