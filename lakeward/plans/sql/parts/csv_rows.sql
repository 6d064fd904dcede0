-- The records as the lake stores them.
-- uses: csv_records
SELECT
    record_id, "timestamp", intrinsics, results,
    year(bronze_day)::INT AS year, month(bronze_day)::INT AS month, day(bronze_day)::INT AS day
FROM csv_records
