-- uses: lake_rows, json_fields, times
SELECT
    r.*,
    t.record_time,
    timezone('Europe/Madrid', t.record_time)::DATE AS local_day,
    i.device, i.fx, i.fy, i.cx, i.cy,
    m.status, m.model, m.value, m.confidence, m.point_count
FROM lake_rows r
LEFT JOIN times t ON t.text = r."timestamp"
LEFT JOIN json_fields i ON i.text = r.intrinsics
LEFT JOIN json_fields m ON m.text = r.results
