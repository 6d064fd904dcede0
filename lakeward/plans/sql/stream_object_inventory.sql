-- uses: file_events
SELECT object_key, size, event_time AS last_modified, event_id
FROM file_events
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) = 1 AND event_type = 'created'
