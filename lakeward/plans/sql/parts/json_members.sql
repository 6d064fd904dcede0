-- uses: json_objects
SELECT
    text,
    member,
    content,
    CASE json_type(content)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE 'null'
    END AS json_type
FROM (
    SELECT
        text,
        unnest(json_keys(document)) AS member,
        unnest(json_extract(document, '$.*')) AS content,
        generate_subscripts(json_keys(document), 1) AS place
    FROM json_objects
)
QUALIFY place = max(place) OVER (PARTITION BY text, member)
