-- uses: csv_rows
SELECT * FROM csv_rows
