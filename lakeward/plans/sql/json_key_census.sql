-- uses: json_members
SELECT column_name, member, json_type, count(*) AS row_count, min(lake_day) AS first_day, max(lake_day) AS last_day
FROM (
    SELECT lake_day, unnest(['intrinsics', 'results']) AS column_name, unnest([intrinsics, results]) AS text FROM lake_rows
)
JOIN json_members USING (text)
GROUP BY ALL
