-- uses: csv_records, readable_days
SELECT record_id, "timestamp", intrinsics, results, NULL::VARCHAR AS operator, year, month, day
FROM lake_records
WHERE make_date(year, month, day) NOT IN (SELECT bronze_day FROM readable_days)
UNION ALL
SELECT record_id, "timestamp", intrinsics, results, operator, year(bronze_day)::INT, month(bronze_day)::INT, day(bronze_day)::INT
FROM csv_records
