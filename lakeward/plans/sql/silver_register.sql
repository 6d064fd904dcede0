SELECT
    year, month, day,
    printf('silver/year=%04d/month=%02d/day=%02d/', year, month, day) AS folder,
    count(*) AS row_count,
    count(DISTINCT record_id) AS distinct_record_ids
FROM silver_records
GROUP BY year, month, day
