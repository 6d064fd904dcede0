-- uses: lake_rows, started_runs
WITH days AS (
    SELECT
        lake_day,
        sum(copies)::BIGINT AS row_count,
        count(*) AS distinct_rows,
        list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS load_factor,
        (SELECT count(*) FROM started_runs WHERE status = 'SUCCESS' AND target_day = lake_day) AS successful_runs
    FROM (SELECT *, count(*) AS copies FROM lake_rows GROUP BY ALL)
    GROUP BY lake_day
)
SELECT
    * EXCLUDE (successful_runs),
    row_count - row_count // load_factor AS excess_rows,
    successful_runs,
    load_factor > 1 OR successful_runs > 1 AS suspect
FROM days
