SELECT
    year,
    month,
    count(DISTINCT day) AS days,
    count(*) AS row_count,
    count(*) - count(DISTINCT [day::VARCHAR, record_id, "timestamp", intrinsics, results]) AS repeated_rows,
    count(*) - count(record_id) AS rows_without_id
FROM lake_records
GROUP BY year, month
