-- Every file that an ingest moves, without the freely chosen uid of its new key.
-- uses: batch_files
SELECT object_key AS old_key, source_prefix, relative_key, bronze_day,
    strftime(bronze_day, 'data/%Y/%m/%d/') || batch_name || '_' AS dest_stem, size, sha256(body) AS sha256
FROM batch_files
