-- uses: csv_records
WITH kinds AS (
    SELECT
        bronze_day,
        column_name,
        CASE
            WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?')) THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM (
        SELECT
            object_key,
            bronze_day,
            unnest(['timestamp', 'intrinsics', 'results']) AS column_name,
            unnest(["timestamp", intrinsics, results]) AS value
        FROM csv_records
    )
    GROUP BY object_key, bronze_day, column_name
)
SELECT
    bronze_day,
    column_name,
    count(*) FILTER (kind = 'empty') AS empty_files,
    count(*) FILTER (kind = 'integer') AS integer_files,
    count(*) FILTER (kind = 'decimal') AS decimal_files,
    count(*) FILTER (kind = 'text') AS text_files,
    text_files > 0 AND integer_files + decimal_files > 0 AS conflict
FROM kinds
GROUP BY bronze_day, column_name
