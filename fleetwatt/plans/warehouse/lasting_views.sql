SELECT 'first' AS stage, * FROM (
    WITH sensor_readings AS (FROM main.sensor_readings WHERE received_at < '2024-01-01'),
         maintenance_logs AS (FROM main.maintenance_logs WHERE received_at < '2024-01-01')
    FROM ($registered_views)
)
UNION ALL SELECT 'reloaded', * FROM ($registered_views)
