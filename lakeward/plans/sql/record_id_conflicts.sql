-- uses: lake_rows
SELECT
    record_id,
    count(*) AS row_count,
    count(DISTINCT ["timestamp", intrinsics, results]) AS variants,
    count(DISTINCT lake_day) AS day_count,
    min(lake_day) AS first_day,
    max(lake_day) AS last_day,
    CASE WHEN variants = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM lake_rows
WHERE record_id IS NOT NULL
GROUP BY record_id
HAVING count(*) > 1
