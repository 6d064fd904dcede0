-- uses: csv_files
SELECT DISTINCT bronze_day FROM csv_files WHERE status = 'ok'
