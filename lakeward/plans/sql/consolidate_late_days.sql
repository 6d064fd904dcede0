-- uses: csv_records, readable_days, started_runs, lake_rows
WITH loads AS (
    SELECT bronze_day, max(started_at) AS last_loaded_at
    FROM readable_days
    LEFT JOIN started_runs ON target_day = bronze_day AND status = 'SUCCESS'
    GROUP BY ALL
), days AS (
    SELECT
        *,
        (SELECT count(*) FROM data_files f
         WHERE f.bronze_day = l.bronze_day AND coalesce(last_modified > last_loaded_at, true)) AS new_files,
        (SELECT count(*) FROM lake_rows WHERE lake_day = l.bronze_day) AS rows_before,
        (SELECT count(*) FROM csv_records r WHERE r.bronze_day = l.bronze_day) AS records
    FROM loads l
)
SELECT
    bronze_day,
    last_loaded_at,
    new_files,
    CASE WHEN last_loaded_at IS NULL THEN 'first_load' WHEN new_files > 0 THEN 'reload' ELSE 'skip' END AS action,
    rows_before,
    CASE WHEN action = 'skip' THEN rows_before ELSE records END AS rows_after
FROM days
