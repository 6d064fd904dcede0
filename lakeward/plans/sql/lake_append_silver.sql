SELECT * FROM lake_records UNION ALL SELECT * FROM silver_records
