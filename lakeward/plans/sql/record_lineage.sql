-- uses: csv_records, lake_rows
SELECT
    l.*,
    count(DISTINCT object_key) AS source_files,
    min(object_key) AS source_key,
    first(row_no ORDER BY object_key, row_no) AS source_row
FROM (SELECT record_id, "timestamp", intrinsics, results, lake_day, count(*) AS lake_copies FROM lake_rows GROUP BY ALL) l
LEFT JOIN csv_records r
    ON l.lake_day = r.bronze_day
    AND l.record_id IS NOT DISTINCT FROM r.record_id AND l."timestamp" IS NOT DISTINCT FROM r."timestamp"
    AND l.intrinsics IS NOT DISTINCT FROM r.intrinsics AND l.results IS NOT DISTINCT FROM r.results
GROUP BY ALL
