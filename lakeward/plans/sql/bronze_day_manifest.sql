-- uses: bronze_files
SELECT
    bronze_day,
    count(*) FILTER (taken) AS data_files,
    coalesce(sum(size) FILTER (taken), 0)::BIGINT AS data_bytes,
    count(*) FILTER (NOT taken) AS other_files,
    coalesce(sum(size) FILTER (NOT taken), 0)::BIGINT AS other_bytes,
    min(object_key) FILTER (taken) AS first_key,
    max(object_key) FILTER (taken) AS last_key,
    bool_or(object_key = strftime(bronze_day, 'data/%Y/%m/%d/_consolidated/data_consolidated.csv')) AS has_consolidated
FROM (SELECT *, lower(name) = 'data.csv' AS taken FROM bronze_files WHERE bronze_day IS NOT NULL)
GROUP BY bronze_day
