-- uses: marker_folders
SELECT
    m.source_prefix AS folder,
    arg_max(o.source_prefix, length(o.source_prefix)) AS parent_folder,
    arg_min(o.source_prefix, length(o.source_prefix)) AS batch_prefix,
    count(*)::INT AS depth,
    m.bronze_day AS own_day,
    arg_min(o.bronze_day, length(o.source_prefix)) AS batch_day,
    (SELECT count(*) FROM upload_files WHERE starts_with(object_key, m.source_prefix)) AS files
FROM marker_folders m
JOIN marker_folders o ON starts_with(m.source_prefix, o.source_prefix) AND m.source_prefix <> o.source_prefix
GROUP BY m.source_prefix, m.bronze_day
