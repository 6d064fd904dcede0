-- uses: upload_files, file_events
WITH latest AS (
    SELECT * FROM file_events
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT
    object_key,
    CASE
        WHEN f.size IS NULL AND e.event_type = 'created' THEN 'vanished'
        WHEN f.size IS NOT NULL AND e.event_type IS DISTINCT FROM 'created' THEN 'unannounced'
        WHEN f.size <> e.size THEN 'size_differs'
    END AS drift,
    regexp_matches(object_key, '(?i)/intrinsics[.]json$') AS is_marker,
    f.size AS stored_size,
    e.event_time AS last_notice_at
FROM upload_files f FULL JOIN latest e USING (object_key)
WHERE starts_with(object_key, 'uploads/') AND drift IS NOT NULL
