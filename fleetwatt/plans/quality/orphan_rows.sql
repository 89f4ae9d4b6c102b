SELECT *
FROM (
    SELECT 'sensor_readings' AS table_name, reading_id AS row_id, asset_id, date, received_at FROM sensor_readings
    UNION ALL SELECT 'maintenance_logs', log_id, asset_id, date, received_at FROM maintenance_logs
)
WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM assets)
