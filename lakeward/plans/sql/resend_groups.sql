-- uses: csv_records
WITH RECURSIVE links AS (
    SELECT DISTINCT a.object_key AS one, b.object_key AS other
    FROM csv_records a
    JOIN csv_records b USING (record_id, "timestamp", intrinsics, results)
), reached AS (
    SELECT object_key, object_key AS found FROM data_files
    UNION
    SELECT object_key, other FROM reached JOIN links ON one = found
)
SELECT
    object_key,
    group_key,
    count(*) OVER members AS group_files,
    min(bronze_day) OVER members AS first_day,
    max(bronze_day) OVER members AS last_day
FROM (SELECT object_key, min(found) AS group_key FROM reached GROUP BY ALL)
JOIN data_files USING (object_key)
WINDOW members AS (PARTITION BY group_key)
