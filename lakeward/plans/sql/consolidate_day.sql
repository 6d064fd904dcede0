-- uses: csv_rows
SELECT * FROM (SELECT * FROM lake_records UNION ALL SELECT * FROM csv_rows)
WHERE make_date(year, month, day) = DATE '2025-03-30'
