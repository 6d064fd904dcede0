-- Every cell of every readable file; row 0 is the header.
-- uses: csv_files
WITH tokens AS (
    SELECT object_key, bronze_day, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
    FROM csv_files
    WHERE status = 'ok'
), lines AS (
    SELECT *, count(*) FILTER (ends_with(token, chr(10))) OVER earlier AS line
    FROM tokens
    WINDOW earlier AS (PARTITION BY object_key ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), filled AS (
    SELECT *, token[:-2] AS raw, regexp_extract(token[:-2], '(?s)^"((?:[^"]|"")*)"(.*)$', ['inside', 'after']) AS quoted
    FROM lines
    QUALIFY token <> chr(10) OR count(*) OVER (PARTITION BY object_key, line) > 1
)
SELECT
    object_key,
    bronze_day,
    dense_rank() OVER (PARTITION BY object_key ORDER BY line) - 1 AS row_no,
    row_number() OVER (PARTITION BY object_key, line ORDER BY n) AS place,
    CASE WHEN starts_with(raw, '"') THEN replace(quoted.inside, '""', '"') || quoted.after ELSE raw END AS text,
    CASE WHEN text NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
        'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN text END AS value
FROM filled
