WITH runs AS (
    SELECT epoch_us(created_at) AS enters, epoch_us(coalesce(started_at, ended_at)) AS leaves FROM ingest_runs
), hours AS (
    SELECT unnest(generate_series(min(enters) // 3600000000, max(enters) // 3600000000)) AS hour FROM runs
), depths AS (
    SELECT instant, (SELECT count(*) FROM runs WHERE enters <= instant AND coalesce(leaves > instant, true)) AS waiting
    FROM (SELECT enters AS instant FROM runs UNION SELECT hour * 3600000000 FROM hours)
)
SELECT
    to_timestamp(hour * 3600) AS hour_start,
    (SELECT count(*) FROM runs WHERE enters // 3600000000 = hour) AS created_runs,
    (SELECT waiting FROM depths WHERE instant = hour * 3600000000) AS waiting_at_start,
    (SELECT max(waiting) FROM depths WHERE instant // 3600000000 = hour) AS peak_waiting
FROM hours
