SELECT DISTINCT
    *,
    regexp_extract(object_key, '(?s)^.*/') AS folder,
    lower(regexp_extract(object_key, '[^/]*$')) AS name
FROM upload_events
WHERE event_type IN ('created', 'removed') AND NOT ends_with(object_key, '/')
