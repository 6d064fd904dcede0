-- uses: typed_rows
SELECT
    level,
    period,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_ids,
    count(DISTINCT device) AS devices,
    avg((status = 'error')::INT) AS error_share,
    avg(value) FILTER (status = 'ok') AS mean_value
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'year', 'all']) AS level,
        unnest([strftime(lake_day, '%Y-%m-%d'), strftime(lake_day, '%Y-%m'), strftime(lake_day, '%Y'), 'all']) AS period
    FROM typed_rows
)
GROUP BY level, period
