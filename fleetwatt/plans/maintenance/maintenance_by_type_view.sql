SELECT asset_type, maintenance_type, count(*) AS event_count,
       round(avg(duration_hours::DECIMAL(28, 9))::DECIMAL(28, 10), 1)::DOUBLE AS avg_duration_hrs,
       round(sum(cost_cad::DECIMAL(28, 9)), 2)::DOUBLE AS total_cost_cad,
       round(avg(cost_cad::DECIMAL(28, 9))::DECIMAL(28, 9), 2)::DOUBLE AS avg_cost_per_event_cad,
       count(*) FILTER (resolved) AS resolved_count
FROM ($known_logs) JOIN assets USING (asset_id)
GROUP BY ALL ORDER BY total_cost_cad DESC NULLS LAST, asset_type, maintenance_type NULLS FIRST
