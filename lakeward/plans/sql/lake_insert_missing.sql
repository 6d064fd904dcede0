SELECT * FROM lake_records
UNION ALL
(SELECT * FROM silver_records EXCEPT ALL SELECT * FROM lake_records)
