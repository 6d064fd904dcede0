-- uses: data_files
SELECT
    object_key,
    first_value(object_key) OVER arrival AS original_key,
    count(*) OVER (PARTITION BY body) AS copies,
    size,
    first_value(bronze_day) OVER arrival = bronze_day AS same_day
FROM data_files
WHERE size > 0
WINDOW arrival AS (PARTITION BY body ORDER BY last_modified, object_key)
QUALIFY object_key <> original_key
