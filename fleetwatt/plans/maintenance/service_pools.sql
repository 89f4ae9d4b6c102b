WITH RECURSIVE links AS (
    SELECT DISTINCT asset_id, technician FROM maintenance_logs JOIN assets USING (asset_id) WHERE technician IS NOT NULL
), neighbours AS (
    SELECT DISTINCT one.asset_id AS here, other.asset_id AS there FROM links one JOIN links other USING (technician)
), reachable(asset_id, here) AS (
    SELECT asset_id, asset_id FROM assets
    UNION
    SELECT asset_id, there FROM reachable JOIN neighbours USING (here)
)
SELECT reachable.asset_id, min(here) AS pool_id, count(DISTINCT here) AS pool_assets,
       count(DISTINCT technician) AS pool_technicians
FROM reachable LEFT JOIN links ON links.asset_id = here
GROUP BY ALL
