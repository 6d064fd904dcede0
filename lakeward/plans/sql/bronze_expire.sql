-- uses: csv_records, lake_rows
WITH unloaded AS (
    SELECT bronze_day, count(*) AS records
    FROM csv_records r
    ANTI JOIN lake_rows l
        ON l.lake_day = r.bronze_day
        AND l.record_id IS NOT DISTINCT FROM r.record_id AND l."timestamp" IS NOT DISTINCT FROM r."timestamp"
        AND l.intrinsics IS NOT DISTINCT FROM r.intrinsics AND l.results IS NOT DISTINCT FROM r.results
    GROUP BY ALL
), judged AS (
    SELECT
        bronze_day,
        size,
        coalesce(records, 0) AS unloaded_records,
        CASE WHEN bronze_day >= DATE '2025-03-31' THEN 'keep_recent' WHEN records > 0 THEN 'keep_unloaded' ELSE 'expire' END AS action,
        action = 'expire' AND coalesce(status, 'ok') = 'ok' AS deleted
    FROM bronze_files
    LEFT JOIN unloaded USING (bronze_day)
    LEFT JOIN csv_files USING (object_key, bronze_day)
    WHERE bronze_day IS NOT NULL
)
SELECT
    bronze_day,
    action,
    unloaded_records,
    count(*) FILTER (deleted) AS deleted_files,
    coalesce(sum(size) FILTER (deleted), 0)::BIGINT AS deleted_bytes,
    count(*) FILTER (NOT deleted) AS remaining_files
FROM judged
GROUP BY ALL
