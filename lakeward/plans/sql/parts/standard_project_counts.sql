-- The rows that each test and snapshot of the standard project finds.
-- uses: typed_rows
WITH days AS (
    SELECT device, lake_day, last(fx ORDER BY record_time NULLS FIRST, fx) AS fx
    FROM typed_rows WHERE device IS NOT NULL AND fx IS NOT NULL GROUP BY ALL
), versions AS (
    SELECT 1 FROM days QUALIFY fx IS DISTINCT FROM lag(fx) OVER (PARTITION BY device ORDER BY lake_day)
), doubled AS (
    SELECT 1 FROM lake_rows GROUP BY lake_day
    HAVING count(*) >= 2 * count(DISTINCT [record_id, "timestamp", intrinsics, results])
)
SELECT
    (SELECT count(*) FROM doubled) AS day_is_not_doubled,
    (SELECT count(*) - count(record_id) FROM lake_rows) AS record_id_is_present,
    (SELECT count(*) FROM versions) AS focal_lengths
