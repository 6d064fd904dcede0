-- uses: batch_files
WITH batches AS (
    SELECT source_prefix, marker_time, count(*) AS files, sum(size)::BIGINT AS bytes FROM batch_files GROUP BY ALL
)
SELECT
    b.*,
    count(*) OVER (PARTITION BY r.run_key) AS runs,
    r.run_id AS last_run_id,
    CASE
        WHEN r.status = 'SUCCESS' THEN 'uploaded_again'
        WHEN r.status IN ('QUEUED', 'STARTED') THEN 'in_progress'
        ELSE 'not_moved'
    END AS cause
FROM batches b JOIN ingest_runs r ON r.run_key = 'ingest_' || b.source_prefix
QUALIFY row_number() OVER (PARTITION BY r.run_key ORDER BY r.created_at DESC, r.run_id DESC) = 1
