SELECT region, maintenance_type, count(*) AS event_count, fsum(cost_cad) AS total_cost_cad
FROM ($known_logs) JOIN assets USING (asset_id)
WHERE asset_type = 'Wind Turbine' AND cost_cad >= 1000
GROUP BY ALL
