-- DuckDB also accepts NaN, infinities and trailing commas, which strict JSON does not.
-- uses: json_texts
SELECT text, try_cast(text AS JSON) AS document
FROM json_texts
WHERE regexp_matches(text, '^[ \t\r\n]*\{') AND json_valid(text)
  AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
