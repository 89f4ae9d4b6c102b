WITH assigned AS (
    SELECT log_id, cost_cad,
           CASE WHEN asset_id IS NULL THEN 'no_asset'
                WHEN asset_id NOT IN (SELECT asset_id FROM assets) THEN 'unknown_asset'
                WHEN date IS NULL THEN 'no_date'
                WHEN NOT EXISTS (
                    FROM sensor_readings r WHERE r.asset_id = l.asset_id AND last_day(r.date) = last_day(l.date)
                ) THEN 'no_readings'
                ELSE 'counted' END AS bucket
    FROM ($known_logs) l
)
SELECT bucket, count(log_id) AS n_logs, coalesce(fsum(cost_cad), 0) AS total_cost_cad
FROM unnest(['no_asset', 'unknown_asset', 'no_date', 'no_readings', 'counted']) buckets(bucket)
LEFT JOIN assigned USING (bucket)
GROUP BY ALL
