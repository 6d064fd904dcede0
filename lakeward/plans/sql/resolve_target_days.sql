-- uses: started_runs, data_files
SELECT
    run_id,
    target_day,
    strftime(target_day, 'data/%Y/%m/%d/') AS bronze_prefix,
    strftime(target_day, 'data/%Y/%m/%d/_consolidated/data_consolidated.csv') AS csv_key,
    strftime(target_day, 'silver/year=%Y/month=%m/day=%d/data_consolidated.parquet') AS parquet_key,
    timezone('Europe/Madrid', created_at)::DATE <> timezone('Europe/Madrid', started_at)::DATE AS slipped,
    count(*) FILTER (last_modified <= started_at) AS files_seen,
    count(*) FILTER (last_modified > started_at) AS files_missed
FROM started_runs
LEFT JOIN data_files ON bronze_day = target_day
GROUP BY ALL
