-- uses: batch_files
SELECT
    source_prefix,
    'ingest_' || source_prefix AS run_key,
    marker_key,
    marker_time,
    bronze_day,
    strftime(bronze_day, 'data/%Y/%m/%d/') AS day_prefix,
    count(*) AS files,
    sum(size)::BIGINT AS bytes
FROM batch_files
GROUP BY ALL
