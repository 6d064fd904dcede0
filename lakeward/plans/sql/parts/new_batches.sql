-- The batches whose run key was never launched.
-- uses: batch_files
SELECT source_prefix, 'ingest_' || source_prefix AS run_key, marker_time, bronze_day,
    count(*) AS files, sum(size)::BIGINT AS bytes
FROM batch_files b ANTI JOIN ingest_runs r ON r.run_key = 'ingest_' || b.source_prefix
GROUP BY ALL
