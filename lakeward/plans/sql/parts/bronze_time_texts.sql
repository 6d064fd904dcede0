-- uses: csv_records
SELECT DISTINCT "timestamp" AS text FROM csv_records
