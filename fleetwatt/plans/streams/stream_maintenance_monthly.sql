SELECT asset_id, strftime(date, '%Y-%m') AS month, count(*) AS maintenance_events,
       count(*) FILTER (resolved IS NOT TRUE) AS open_events,
       coalesce(fsum(cost_cad), 0) AS total_maintenance_cost, coalesce(fsum(duration_hours), 0) AS maintenance_hours
FROM ($current_logs)
WHERE asset_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
