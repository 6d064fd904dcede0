-- uses: csv_rows, readable_days
SELECT * FROM lake_records WHERE make_date(year, month, day) NOT IN (SELECT bronze_day FROM readable_days)
UNION ALL
SELECT * FROM csv_rows
