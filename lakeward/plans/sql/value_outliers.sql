-- uses: readings
WITH centred AS (
    SELECT record_id, "timestamp", device, value, median(value) OVER (PARTITION BY device) AS median_value
    FROM readings
    WHERE status = 'ok' AND value IS NOT NULL
)
SELECT *, 0.6745::DOUBLE * (value - median_value) / mad AS score
FROM (SELECT *, median(abs(value - median_value)) OVER (PARTITION BY device) AS mad FROM centred)
WHERE mad > 0 AND abs(score) > 3.5
