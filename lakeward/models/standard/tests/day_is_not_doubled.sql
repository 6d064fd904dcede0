SELECT year, month, day FROM {{ ref('daily_counts') }} WHERE row_count >= 2 * distinct_rows
