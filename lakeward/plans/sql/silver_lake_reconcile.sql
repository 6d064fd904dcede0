-- uses: lake_and_silver_rows
WITH silver AS (SELECT * EXCLUDE (store) FROM lake_and_silver_rows WHERE store = 'silver'),
lake AS (SELECT * EXCLUDE (store) FROM lake_and_silver_rows WHERE store = 'lake'),
days AS (
    SELECT
        silver_day,
        (SELECT count(*) FROM silver WHERE lake_day = silver_day) AS silver_rows,
        (SELECT count(*) FROM lake WHERE lake_day = silver_day) AS lake_rows,
        (SELECT count(*) FROM (FROM silver EXCEPT ALL FROM lake) WHERE lake_day = silver_day) AS missing_rows,
        (SELECT count(*) FROM (FROM lake EXCEPT ALL FROM silver) WHERE lake_day = silver_day) AS surplus_rows
    FROM (SELECT DISTINCT lake_day AS silver_day FROM silver)
)
SELECT
    *,
    CASE
        WHEN missing_rows + surplus_rows = 0 THEN 'match'
        WHEN surplus_rows = 0 THEN 'missing'
        WHEN missing_rows = 0 THEN 'surplus'
        ELSE 'mixed'
    END AS state
FROM days
