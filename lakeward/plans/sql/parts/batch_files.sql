-- uses: marker_folders
SELECT
    f.*,
    b.*,
    regexp_extract(rtrim(b.source_prefix, '/'), '[^/]*$') AS batch_name,
    substr(f.object_key, length(b.source_prefix) + 1) AS relative_key
FROM marker_folders b
JOIN upload_files f ON starts_with(f.object_key, b.source_prefix)
WHERE NOT EXISTS (
    SELECT 1 FROM marker_folders o
    WHERE o.source_prefix <> b.source_prefix AND starts_with(b.source_prefix, o.source_prefix)
)
