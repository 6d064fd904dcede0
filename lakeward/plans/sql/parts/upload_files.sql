SELECT *, regexp_extract(object_key, '(?s)^.*/') AS folder, regexp_extract(object_key, '[^/]*$') AS name
FROM upload_objects
WHERE NOT ends_with(object_key, '/')
