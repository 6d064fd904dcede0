-- uses: json_members
SELECT
    text,
    max(string) FILTER (member = 'device') AS device,
    max(number) FILTER (member = 'fx') AS fx,
    max(number) FILTER (member = 'fy') AS fy,
    max(number) FILTER (member = 'cx') AS cx,
    max(number) FILTER (member = 'cy') AS cy,
    max(string) FILTER (member = 'status') AS status,
    max(string) FILTER (member = 'model') AS model,
    max(number) FILTER (member = 'value') AS value,
    max(number) FILTER (member = 'confidence') AS confidence,
    (max(json_array_length(content)) FILTER (member = 'points' AND json_type = 'array'))::INT AS point_count
FROM (
    SELECT
        *,
        CASE WHEN json_type = 'string' THEN content ->> '$' END AS string,
        CASE WHEN json_type = 'number' AND isfinite(try_cast(content::VARCHAR AS DOUBLE))
            THEN try_cast(content::VARCHAR AS DOUBLE) END AS number
    FROM json_members
)
GROUP BY text
