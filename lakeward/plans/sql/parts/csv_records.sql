-- uses: csv_columns
SELECT
    object_key,
    row_no,
    bronze_day,
    max(value) FILTER (column_name = 'record_id') AS record_id,
    max(value) FILTER (column_name = 'timestamp') AS "timestamp",
    max(value) FILTER (column_name = 'intrinsics') AS intrinsics,
    max(value) FILTER (column_name = 'results') AS results,
    max(value) FILTER (column_name = 'operator') AS operator,
    count(*) AS cells
FROM csv_cells
LEFT JOIN csv_columns USING (object_key, bronze_day, place)
WHERE row_no > 0
GROUP BY ALL
