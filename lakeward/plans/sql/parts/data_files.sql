-- uses: bronze_files
SELECT * FROM bronze_files WHERE bronze_day IS NOT NULL AND lower(name) = 'data.csv'
