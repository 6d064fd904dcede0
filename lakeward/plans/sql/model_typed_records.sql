-- uses: typed_rows
SELECT * EXCLUDE ("timestamp", intrinsics, results, year, month, day) FROM typed_rows
