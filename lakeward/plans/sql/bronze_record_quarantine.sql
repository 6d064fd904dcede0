-- uses: json_texts=bronze_json_texts, json_objects, time_texts=bronze_time_texts, times
SELECT
    r.* EXCLUDE (operator, cells),
    CASE
        WHEN record_id IS NULL THEN 'missing_id'
        WHEN t.record_time IS NULL THEN 'bad_time'
        WHEN i.text IS NULL THEN 'bad_intrinsics'
        WHEN m.text IS NULL THEN 'bad_results'
        ELSE 'accepted'
    END AS verdict
FROM csv_records r
LEFT JOIN times t ON t.text = r."timestamp"
LEFT JOIN json_objects i ON i.text = r.intrinsics
LEFT JOIN json_objects m ON m.text = r.results
