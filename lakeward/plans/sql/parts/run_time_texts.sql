SELECT DISTINCT marker_time AS text FROM ingest_runs
