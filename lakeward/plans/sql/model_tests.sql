-- uses: typed_rows, started_runs
WITH counts AS (
    SELECT
        count(*) - count(record_id) AS not_null_record_id,
        count(*) - count("timestamp") AS not_null_timestamp,
        count(*) - count(intrinsics) AS not_null_intrinsics,
        count(*) - count(results) AS not_null_results,
        count(*) FILTER (id_rows > 1) AS unique_record_id,
        count("timestamp") - count(record_time) AS valid_timestamp,
        count(*) FILTER (status NOT IN ('ok', 'low', 'error')) AS accepted_status,
        count(*) FILTER (NOT loaded) AS day_has_run
    FROM (
        SELECT
            *,
            count(record_id) OVER (PARTITION BY record_id) AS id_rows,
            lake_day IN (SELECT target_day FROM started_runs WHERE status = 'SUCCESS') AS loaded
        FROM typed_rows
    )
)
SELECT *, failures = 0 AS passed FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME test_name VALUE failures)
