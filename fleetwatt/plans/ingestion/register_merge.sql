WITH winners AS (
    SELECT * EXCLUDE (received_at) FROM ($asset_register)
    WHERE region IS NOT NULL AND capacity_kw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY received_at DESC) = 1
), changes AS (
    SELECT * FROM winners EXCEPT SELECT * FROM ($known_assets)
)
SELECT *, CASE WHEN asset_id IN (SELECT asset_id FROM assets) THEN 'updated' ELSE 'inserted' END AS action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM ($known_assets) ANTI JOIN changes USING (asset_id)
