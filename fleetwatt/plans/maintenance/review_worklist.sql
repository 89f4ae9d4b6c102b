WITH concerns AS (
    SELECT asset_id, region,
           asset_id IN (SELECT asset_id FROM ($underperformers)) AS flagged,
           (SELECT count(DISTINCT date) FROM ($rated_readings) r WHERE r.asset_id = a.asset_id AND exceeded = 2)
               AS high_risk_days,
           (SELECT count(*) FROM ($current_logs) l WHERE l.asset_id = a.asset_id AND resolved IS NOT TRUE)
               AS open_jobs
    FROM assets a
)
SELECT *,
       row_number() OVER (PARTITION BY region ORDER BY flagged DESC, high_risk_days DESC, open_jobs DESC, asset_id)
           AS priority
FROM concerns
WHERE flagged OR high_risk_days > 0 OR open_jobs > 0
