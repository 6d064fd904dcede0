-- uses: typed_rows
SELECT
    device,
    count(*) AS row_count,
    count(*) FILTER (status = 'error') AS error_rows,
    min(lake_day) AS first_day,
    max(lake_day) AS last_day,
    max(record_time) FILTER (local_day <= lake_day) AS last_time
FROM typed_rows
WHERE device IS NOT NULL
GROUP BY device
