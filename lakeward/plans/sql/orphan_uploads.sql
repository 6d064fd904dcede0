-- uses: marker_folders
SELECT
    folder,
    count(*) AS files,
    sum(size)::BIGINT AS bytes,
    max(last_modified) AS newest,
    bool_or(lower(name) = 'data.csv') AS has_data,
    max(last_modified) < TIMESTAMPTZ '2025-04-06 00:00:00+00' AS stale,
    EXISTS (
        SELECT 1 FROM ingest_runs r
        WHERE status = 'SUCCESS' AND ends_with(r.source_prefix, '/') AND starts_with(folder, r.source_prefix)
    ) AS ingested_before
FROM upload_files
WHERE starts_with(object_key, 'uploads/')
  AND NOT EXISTS (SELECT 1 FROM marker_folders WHERE starts_with(object_key, source_prefix))
GROUP BY folder
