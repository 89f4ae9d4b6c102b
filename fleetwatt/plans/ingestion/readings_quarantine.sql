WITH versions AS (
    SELECT reading_id, received_at, asset_id, date, efficiency, count(*) AS n_copies FROM ($known_readings) GROUP BY ALL
), checked AS (
    SELECT *,
           CASE WHEN received_at < max(received_at) OVER (PARTITION BY reading_id) THEN 'superseded'
                WHEN asset_id IS NULL OR date IS NULL THEN 'missing_required'
                WHEN asset_id NOT IN (SELECT asset_id FROM assets) THEN 'unknown_asset'
                WHEN efficiency < 0 OR efficiency > 1 THEN 'bad_efficiency' END AS fault
    FROM versions
)
SELECT reading_id, received_at, coalesce(fault, 'duplicate_day') AS reason, n_copies
FROM checked
QUALIFY fault IS NOT NULL
     OR row_number() OVER (PARTITION BY asset_id, date, fault ORDER BY received_at DESC, reading_id DESC) > 1
