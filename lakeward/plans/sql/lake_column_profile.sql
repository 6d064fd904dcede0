WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY year, month, column_name, value) AS copies
    FROM (
        SELECT
            year,
            month,
            unnest(['record_id', 'timestamp', 'intrinsics', 'results']) AS column_name,
            unnest([record_id, "timestamp", intrinsics, results]) AS value
        FROM lake_records
    )
)
SELECT
    year,
    month,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    avg(length(value)) AS mean_length,
    first(value ORDER BY copies DESC, value) AS top_value,
    max(copies) AS top_count
FROM cells
GROUP BY year, month, column_name
