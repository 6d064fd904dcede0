-- uses: upload_files
SELECT
    (row_number() OVER (ORDER BY object_key))::INT AS request_no,
    object_key AS marker_key,
    folder AS source_prefix,
    'ingest_' || folder AS run_key,
    last_modified AS marker_time,
    row_number() OVER (PARTITION BY folder ORDER BY object_key) = 1
        AND NOT EXISTS (SELECT 1 FROM ingest_runs r WHERE r.run_key = 'ingest_' || folder) AS launched
FROM upload_files
WHERE lower(name) = 'intrinsics.json' AND starts_with(folder, 'uploads/') AND folder <> 'uploads/'
QUALIFY request_no <= 500
