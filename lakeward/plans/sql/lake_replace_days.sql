SELECT * FROM lake_records ANTI JOIN silver_records USING (year, month, day)
UNION ALL
SELECT * FROM silver_records
