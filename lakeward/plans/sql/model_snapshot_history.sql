-- uses: lake_rows
WITH states AS (
    SELECT * FROM lake_rows
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id, lake_day
        ORDER BY "timestamp" DESC NULLS LAST, intrinsics DESC NULLS LAST, results DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY ["timestamp", intrinsics, results]
        IS DISTINCT FROM lag(["timestamp", intrinsics, results]) OVER (PARTITION BY record_id ORDER BY lake_day)
)
SELECT
    record_id,
    (row_number() OVER in_order)::INT AS version,
    "timestamp", intrinsics, results,
    lake_day AS valid_from,
    lead(lake_day) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY record_id ORDER BY lake_day)
