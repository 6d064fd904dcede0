-- uses: batch_files, bronze_files
SELECT object_key, bronze_day, body FROM batch_files WHERE lower(name) = 'data.csv'
UNION ALL
SELECT object_key, bronze_day, body FROM bronze_files
WHERE lower(name) = 'data.csv' AND bronze_day IN (SELECT bronze_day FROM batch_files)
