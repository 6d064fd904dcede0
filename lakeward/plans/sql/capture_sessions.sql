-- uses: readings
WITH pauses AS (
    SELECT *, epoch_us(record_time) - lag(epoch_us(record_time)) OVER (PARTITION BY device ORDER BY record_time) AS pause
    FROM readings
    WHERE record_time IS NOT NULL
)
SELECT
    device,
    min(record_time) AS session_start,
    max(record_time) AS session_end,
    count(*) AS readings,
    count(*) FILTER (status = 'error') AS errors,
    avg(value) FILTER (status = 'ok') AS mean_value
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY device ORDER BY record_time) AS session FROM pauses)
GROUP BY device, session
