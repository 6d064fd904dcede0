-- uses: folder_uploads
SELECT
    folder AS source_prefix,
    'ingest_' || folder AS run_key,
    min(event_time) AS marker_time,
    timezone('Europe/Madrid', min(event_time))::DATE AS bronze_day,
    count(*) AS marker_events
FROM folder_uploads
WHERE name = 'intrinsics.json'
GROUP BY folder
