-- uses: upload_files, bronze_files
SELECT
    object_key,
    zone,
    folder,
    regexp_extract(rtrim(folder, '/'), '[^/]*$') AS folder_name,
    name AS file_name,
    size,
    last_modified,
    replace(strftime(timezone('UTC', last_modified), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS modified_iso
FROM (
    SELECT *, 'landing' AS zone FROM upload_files WHERE starts_with(object_key, 'uploads/')
    UNION ALL BY NAME
    SELECT *, 'bronze' AS zone FROM bronze_files WHERE starts_with(object_key, 'data/')
)
