-- uses: lake_rows
SELECT intrinsics AS text FROM lake_rows UNION SELECT results FROM lake_rows
