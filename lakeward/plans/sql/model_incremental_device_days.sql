-- uses: lake_rows=lake_and_silver_rows, readings
SELECT
    device,
    local_day,
    count(*) AS readings,
    count(*) FILTER (status = 'error') AS errors,
    count(value) FILTER (status = 'ok') AS measured,
    avg(value) FILTER (status = 'ok') AS mean_value,
    min(value) FILTER (status = 'ok') AS min_value,
    max(value) FILTER (status = 'ok') AS max_value,
    max(record_time) AS last_time
FROM readings
WHERE record_time IS NOT NULL
GROUP BY device, local_day
