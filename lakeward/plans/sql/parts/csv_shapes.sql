-- uses: csv_records
WITH headers AS (SELECT object_key, list(text) AS header FROM csv_cells WHERE row_no = 0 GROUP BY ALL),
counts AS (
    SELECT
        object_key,
        len(header)::INT AS header_cells,
        coalesce(array_to_string(
            [name FOR name IN ['record_id', 'timestamp', 'intrinsics', 'results'] IF NOT list_contains(header, name)], ','
        ), '') AS missing_columns,
        count(row_no) AS records,
        count(*) FILTER (cells < len(header)) AS short_rows,
        count(*) FILTER (cells > len(header)) AS long_rows
    FROM headers
    LEFT JOIN csv_records USING (object_key)
    GROUP BY object_key, header
)
SELECT * EXCLUDE (tokens) FROM csv_files LEFT JOIN counts USING (object_key)
