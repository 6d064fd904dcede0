-- uses: data_files=data_files_after_ingest, csv_rows
SELECT * FROM csv_rows
