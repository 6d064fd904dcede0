-- uses: typed_rows
SELECT DISTINCT record_id, "timestamp", intrinsics, results, device, record_time, local_day, status, value
FROM typed_rows
WHERE device IS NOT NULL
