-- uses: csv_records, bronze_files
SELECT intrinsics AS text FROM csv_records
UNION SELECT results FROM csv_records
UNION SELECT try(decode(body)) FROM bronze_files WHERE lower(name) = 'intrinsics.json'
