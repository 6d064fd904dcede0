-- uses: typed_rows
WITH observations AS (
    SELECT DISTINCT device, record_time, fx, fy, cx, cy
    FROM typed_rows
    WHERE COLUMNS(['device', 'record_time', 'fx', 'fy', 'cx', 'cy']) IS NOT NULL
), changes AS (
    SELECT *, [fx, fy, cx, cy] IS DISTINCT FROM lag([fx, fy, cx, cy]) OVER in_order AS changed, row_number() OVER in_order AS n
    FROM observations
    WINDOW in_order AS (PARTITION BY device ORDER BY record_time, fx, fy, cx, cy)
)
SELECT
    device, period_no, fx, fy, cx, cy,
    min(record_time) AS first_time,
    max(record_time) AS last_time,
    count(*) AS observations,
    fx - lag(fx) OVER (PARTITION BY device ORDER BY period_no) AS fx_change
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY device ORDER BY n) AS period_no FROM changes)
GROUP BY device, period_no, fx, fy, cx, cy
