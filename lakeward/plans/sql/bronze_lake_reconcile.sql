-- uses: csv_records, lake_rows
WITH bronze AS (SELECT bronze_day AS held_on, record_id, "timestamp", intrinsics, results FROM csv_records),
lake AS (SELECT lake_day AS held_on, record_id, "timestamp", intrinsics, results FROM lake_rows),
days AS (
    SELECT
        bronze_day,
        (SELECT count(*) FROM bronze WHERE held_on = bronze_day) AS bronze_rows,
        (SELECT count(*) FROM lake WHERE held_on = bronze_day) AS lake_rows,
        (SELECT count(*) FROM (FROM bronze EXCEPT ALL FROM lake) WHERE held_on = bronze_day) AS missing_rows,
        (SELECT count(*) FROM (FROM lake EXCEPT ALL FROM bronze) WHERE held_on = bronze_day) AS surplus_rows
    FROM (SELECT DISTINCT bronze_day FROM data_files)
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
