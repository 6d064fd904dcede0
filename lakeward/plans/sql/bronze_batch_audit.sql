-- uses: json_texts=bronze_json_texts, json_fields
WITH files AS (
    SELECT *, regexp_extract(object_key, '^data/..../../../[^/]*/') AS batch_prefix
    FROM bronze_files
    WHERE bronze_day IS NOT NULL AND batch_prefix <> '' AND batch_prefix[17:] <> '_consolidated/'
), markers AS (
    SELECT batch_prefix, true AS present, try(decode(body)) AS text
    FROM files
    WHERE folder = batch_prefix AND lower(name) = 'intrinsics.json'
    QUALIFY row_number() OVER (PARTITION BY batch_prefix ORDER BY object_key) = 1
), folders AS (
    SELECT batch_prefix, count(*) AS files, sum(size)::BIGINT AS bytes, count(*) FILTER (lower(name) = 'data.csv') AS data_files
    FROM files
    GROUP BY ALL
), records AS (SELECT batch_prefix, row_no, intrinsics FROM csv_records JOIN files USING (object_key))
SELECT
    folders.*,
    count(row_no) AS records,
    CASE WHEN present IS NULL THEN 'missing' WHEN o.text IS NULL THEN 'invalid' ELSE 'ok' END AS marker_state,
    m.device,
    count(*) FILTER (r.device <> m.device OR r.fx <> m.fx OR r.fy <> m.fy OR r.cx <> m.cx OR r.cy <> m.cy) AS mismatched_records
FROM folders
LEFT JOIN markers USING (batch_prefix)
LEFT JOIN records USING (batch_prefix)
LEFT JOIN json_objects o ON o.text = markers.text
LEFT JOIN json_fields m ON m.text = markers.text
LEFT JOIN json_fields r ON r.text = records.intrinsics
GROUP BY ALL
