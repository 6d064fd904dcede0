-- uses: data_files=data_files_of_both_zones, csv_files, csv_records
SELECT bronze_day AS lake_day, rows_before, records AS table_rows, records AS silver_rows, distinct_rows,
    coalesce(files, 0) AS data_files, CASE WHEN any_readable THEN records END AS csv_rows
FROM (
    SELECT bronze_day, count(*) AS records, count(*) FILTER (starts_with(object_key, 'data/')) AS rows_before,
        count(DISTINCT [record_id, "timestamp", intrinsics, results]) AS distinct_rows
    FROM csv_records
    GROUP BY ALL
)
LEFT JOIN (
    SELECT bronze_day, count(*) AS files, bool_or(status = 'ok') AS any_readable
    FROM csv_files
    WHERE starts_with(object_key, 'uploads/') OR bronze_day >= DATE '2025-03-31' OR status <> 'ok'
    GROUP BY ALL
) USING (bronze_day)
