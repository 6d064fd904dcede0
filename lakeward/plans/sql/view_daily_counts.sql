SELECT
    year, month, day,
    count(*) AS row_count,
    count(DISTINCT [record_id, "timestamp", intrinsics, results]) AS distinct_rows,
    count(DISTINCT record_id) AS distinct_record_ids,
    count(results) AS rows_with_results
FROM lake_records
GROUP BY year, month, day
