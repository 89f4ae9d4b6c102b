-- The jobs whose cost is predicted, with their bills.
SELECT log_id, cost_cad
FROM ($current_logs) JOIN assets USING (asset_id)
WHERE date >= DATE '2024-01-01' AND duration_hours > 0
