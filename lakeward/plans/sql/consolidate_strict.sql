-- uses: csv_shapes
WITH dates AS (
    SELECT unnest(generate_series(min(bronze_day), max(bronze_day), INTERVAL 1 DAY))::DATE AS bronze_day FROM data_files
), judged AS (SELECT *, status <> 'ok' OR long_rows > 0 AS bad FROM csv_shapes)
SELECT
    bronze_day,
    CASE WHEN count(object_key) = 0 THEN 'no_files' WHEN bool_or(bad) THEN 'failed' ELSE 'loaded' END AS outcome,
    count(object_key) AS files,
    count(*) FILTER (bad) AS bad_files,
    min(object_key) FILTER (bad) AS first_bad_key,
    CASE WHEN outcome = 'loaded' THEN sum(records) ELSE 0 END::BIGINT AS rows_loaded
FROM dates
LEFT JOIN judged USING (bronze_day)
GROUP BY bronze_day
