-- Each data file cut into tokens: a cell together with the comma or line end that follows it.
-- uses: data_files
SELECT
    object_key,
    bronze_day,
    tokens,
    CASE
        WHEN text IS NULL THEN 'not_utf8'
        WHEN array_to_string(tokens, '') <> text THEN 'open_quote'
        WHEN trim(text, chr(10)) = '' THEN 'no_header'
        ELSE 'ok'
    END AS status
FROM (
    SELECT *, regexp_extract_all(text, '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?[,\n]') AS tokens
    FROM (
        SELECT *, replace(regexp_replace(try(decode(body)), '^\x{feff}', ''), chr(13) || chr(10), chr(10)) || chr(10) AS text
        FROM data_files
    )
)
