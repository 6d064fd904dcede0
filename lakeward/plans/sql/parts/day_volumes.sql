SELECT make_date(year, month, day) AS lake_day, count(*) AS volume
FROM (SELECT DISTINCT * FROM lake_records)
GROUP BY ALL
