-- uses: times
SELECT
    lake_day,
    count(*) FILTER (lag IS NULL) AS no_time,
    count(*) FILTER (lag < 0) AS ahead,
    count(*) FILTER (lag = 0) AS same_day,
    count(*) FILTER (lag = 1) AS one_day,
    count(*) FILTER (lag BETWEEN 2 AND 7) AS within_week,
    count(*) FILTER (lag > 7) AS older,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) * 95 + 99) // 100] AS p95_lag
FROM (
    SELECT lake_day, (lake_day - timezone('Europe/Madrid', record_time)::DATE)::INT AS lag
    FROM lake_rows
    LEFT JOIN times ON text = "timestamp"
)
GROUP BY lake_day
