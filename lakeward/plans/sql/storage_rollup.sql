-- uses: upload_files, bronze_files
SELECT
    zone,
    object_key[:cut] AS prefix,
    (len(string_split(prefix, '/')) - 1)::INT AS depth,
    count(*) AS files,
    sum(size)::BIGINT AS bytes,
    count(*) FILTER (folder = object_key[:cut]) AS direct_files,
    max(size) AS largest_bytes,
    min(last_modified) AS oldest,
    max(last_modified) AS newest
FROM (
    SELECT * EXCLUDE (body), unnest(range(1, length(object_key))) AS cut
    FROM (SELECT *, 'landing' AS zone FROM upload_files UNION ALL BY NAME SELECT *, 'bronze' AS zone FROM bronze_files)
)
WHERE object_key[cut] = '/'
GROUP BY zone, prefix
