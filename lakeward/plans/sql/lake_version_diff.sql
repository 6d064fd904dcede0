WITH reloaded AS (
    SELECT * FROM lake_records ANTI JOIN silver_records USING (year, month, day)
    UNION ALL
    SELECT * FROM silver_records
)
SELECT *, count(*) AS copies
FROM (
    SELECT *, 'insert' AS change FROM (SELECT * FROM reloaded EXCEPT ALL SELECT * FROM lake_records)
    UNION ALL
    SELECT *, 'delete' FROM (SELECT * FROM lake_records EXCEPT ALL SELECT * FROM reloaded)
)
GROUP BY ALL
