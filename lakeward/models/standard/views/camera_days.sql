-- Per camera and loaded day: its volume, its errors and the focal length it used last.
SELECT
    device,
    lake_day,
    count(*) AS row_count,
    count_if(status = 'error') AS error_rows,
    max(CASE WHEN fx IS NOT NULL THEN struct(record_time, fx) END).fx AS last_fx
FROM {{ ref('typed_records') }}
GROUP BY device, lake_day
HAVING count(device) > 0
