-- uses: csv_columns
SELECT
    h.bronze_day,
    column_name,
    count(DISTINCT h.object_key) AS files,
    count(value) AS filled_cells,
    column_name IN ('record_id', 'timestamp', 'intrinsics', 'results') AS kept,
    min(h.bronze_day) OVER (PARTITION BY column_name) AS first_seen
FROM csv_columns h
LEFT JOIN csv_cells c ON c.object_key = h.object_key AND c.place = h.place AND c.row_no > 0
GROUP BY h.bronze_day, column_name
