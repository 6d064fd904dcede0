SELECT record_id, count(*) AS silver_rows FROM silver_records WHERE record_id IS NOT NULL GROUP BY ALL
