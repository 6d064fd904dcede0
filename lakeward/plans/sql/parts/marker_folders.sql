-- uses: upload_files
SELECT
    folder AS source_prefix,
    object_key AS marker_key,
    last_modified AS marker_time,
    timezone('Europe/Madrid', last_modified)::DATE AS bronze_day
FROM upload_files
WHERE lower(name) = 'intrinsics.json' AND starts_with(folder, 'uploads/') AND folder <> 'uploads/'
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY object_key) = 1
