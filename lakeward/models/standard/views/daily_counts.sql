-- The counts to check after each load. Texts compare exactly, and null equals null.
-- Rows are told apart by a SHA-256 of their cells and lengths, so that the long cells are not shuffled.
SELECT
    year,
    month,
    day,
    sum(row_count) AS row_count,
    sum(distinct_rows) AS distinct_rows,
    count(record_id) AS distinct_record_ids,
    sum(rows_with_results) AS rows_with_results
FROM (
    SELECT
        year,
        month,
        day,
        record_id,
        sum(copies) AS row_count,
        count(*) AS distinct_rows,
        sum(with_results) AS rows_with_results
    FROM (
        SELECT year, month, day, record_id, count(*) AS copies, count(results) AS with_results
        FROM {{ ref('lake') }}
        GROUP BY year, month, day, record_id, unhex(sha2(concat_ws(
            ':',
            coalesce(octet_length(`timestamp`), -1),
            coalesce(octet_length(intrinsics), -1),
            coalesce(octet_length(results), -1),
            `timestamp`,
            intrinsics,
            results
        ), 256))
    )
    GROUP BY year, month, day, record_id
)
GROUP BY year, month, day
