SELECT
    *,
    regexp_extract(object_key, '(?s)^.*/') AS folder,
    regexp_extract(object_key, '[^/]*$') AS name,
    CASE WHEN regexp_matches(object_key, '^data/\d{4}/\d\d/\d\d/') AND object_key[6:9] <> '0000'
        THEN try_strptime(object_key[6:15], '%Y/%m/%d')::DATE END AS bronze_day
FROM bronze_objects
WHERE NOT ends_with(object_key, '/')
