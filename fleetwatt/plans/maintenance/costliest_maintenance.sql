SELECT asset_id, date, maintenance_type, duration_hours, cost_cad
FROM ($known_logs)
ORDER BY cost_cad DESC NULLS LAST, log_id, received_at
LIMIT 5
