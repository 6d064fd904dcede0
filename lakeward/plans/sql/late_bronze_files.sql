-- uses: data_files
SELECT
    object_key,
    bronze_day,
    timezone('Europe/Madrid', bronze_day + TIME '23:59:00') AS cutoff,
    last_modified AS landed_at,
    (epoch_us(last_modified) - epoch_us(cutoff)) // 1000000 AS seconds_late,
    (timezone('Europe/Madrid', last_modified)::DATE - bronze_day)::INT AS days_late
FROM data_files
WHERE last_modified > cutoff
