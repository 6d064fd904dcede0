-- uses: lake_and_silver_rows
WITH winners AS (
    SELECT store, record_id, {'timestamp': "timestamp", 'intrinsics': intrinsics, 'results': results, 'lake_day': lake_day} AS won
    FROM lake_and_silver_rows
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store, record_id
        ORDER BY lake_day DESC, "timestamp" DESC NULLS LAST, intrinsics DESC NULLS LAST, results DESC NULLS LAST
    ) = 1
), merged AS (
    SELECT
        record_id,
        CASE
            WHEN l.store IS NULL THEN 'inserted'
            WHEN s.won.lake_day >= l.won.lake_day AND s.won IS DISTINCT FROM l.won THEN 'updated'
            ELSE 'kept'
        END AS action,
        CASE WHEN action = 'kept' THEN l.won ELSE s.won END AS stored
    FROM (FROM winners WHERE store = 'lake') l
    FULL JOIN (FROM winners WHERE store = 'silver') s USING (record_id)
)
SELECT record_id, unnest(stored), action FROM merged
