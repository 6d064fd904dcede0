-- uses: folder_uploads
SELECT
    m.event_id,
    m.folder AS source_prefix,
    m.event_time AS marker_time,
    count(d.event_id) AS data_events,
    CASE WHEN data_events > 0 THEN 'ready' ELSE 'no_data' END AS state,
    CASE WHEN data_events > 0 THEN greatest(m.event_time, min(d.event_time)) END AS ready_at
FROM folder_uploads m
LEFT JOIN folder_uploads d
    ON d.folder = m.folder AND d.name = 'data.csv' AND abs(epoch_us(d.event_time) - epoch_us(m.event_time)) <= 600e6
WHERE m.name = 'intrinsics.json'
GROUP BY m.event_id, m.folder, m.event_time
