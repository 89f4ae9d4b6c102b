SELECT 'assets' AS table_name, count(*) AS n_rows FROM assets
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
UNION ALL SELECT 'maintenance_logs', count(*) FROM maintenance_logs
UNION ALL SELECT 'efficiency_metrics', count(*) FROM ($monthly_asset_metrics)
