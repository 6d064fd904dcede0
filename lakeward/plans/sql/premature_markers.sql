-- uses: folder_uploads
WITH arrivals AS (SELECT object_key, folder, name, min(event_time) AS arrival FROM folder_uploads GROUP BY ALL),
markers AS (SELECT folder, min(arrival) AS marker_at FROM arrivals WHERE name = 'intrinsics.json' GROUP BY ALL)
SELECT m.folder, marker_at, count(*) AS late_files, max(arrival) AS last_file_at, bool_or(name = 'data.csv') AS data_late
FROM markers m
JOIN arrivals ON starts_with(object_key, m.folder) AND name <> 'intrinsics.json' AND arrival > marker_at
GROUP BY ALL
