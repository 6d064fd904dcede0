-- uses: csv_records
SELECT * EXCLUDE (operator, cells) FROM csv_records
