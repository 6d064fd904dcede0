SELECT DISTINCT * FROM lake_records
