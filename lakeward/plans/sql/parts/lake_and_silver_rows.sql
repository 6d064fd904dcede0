SELECT *, make_date(year, month, day) AS lake_day
FROM (SELECT *, 'lake' AS store FROM lake_records UNION ALL SELECT *, 'silver' FROM silver_records)
