-- uses: lake_rows
SELECT DISTINCT "timestamp" AS text FROM lake_rows
