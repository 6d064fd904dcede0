-- uses: lake_rows=lake_and_silver_rows, typed_rows
SELECT
    store,
    lake_day,
    count(*) AS rows_before,
    count(*) FILTER (device = 'cam-000003') AS rows_deleted,
    rows_before - rows_deleted AS rows_after
FROM typed_rows
GROUP BY store, lake_day
