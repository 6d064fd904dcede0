-- uses: csv_records
SELECT
    bronze_day,
    row_number() OVER (PARTITION BY bronze_day ORDER BY object_key, r.row_no) AS row_no,
    record_id, "timestamp", intrinsics, results
FROM csv_records r
