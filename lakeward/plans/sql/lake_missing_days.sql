-- uses: lake_rows, started_runs, data_files
WITH dates AS (
    SELECT unnest(generate_series(min(lake_day), DATE '2025-04-06', INTERVAL 1 DAY))::DATE AS missing_day FROM lake_rows
), missing AS (
    SELECT missing_day, missing_day - (row_number() OVER (ORDER BY missing_day))::INT AS stretch
    FROM dates
    WHERE missing_day NOT IN (SELECT lake_day FROM lake_rows)
)
SELECT
    missing_day,
    min(missing_day) OVER (PARTITION BY stretch) AS gap_start,
    (count(*) OVER (PARTITION BY stretch))::INT AS gap_days,
    (SELECT count(*) FROM started_runs WHERE target_day = missing_day) AS runs,
    (SELECT last(status ORDER BY started_at, run_id) FROM started_runs WHERE target_day = missing_day) AS last_status,
    (SELECT count(*) FROM silver_records WHERE make_date(year, month, day) = missing_day) AS silver_rows,
    (SELECT count(*) FROM data_files WHERE bronze_day = missing_day) AS data_files
FROM missing
