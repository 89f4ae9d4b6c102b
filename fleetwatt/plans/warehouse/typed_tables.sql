WITH profiles AS (
    SELECT 'assets' AS table_name, {'type': typeof(min(COLUMNS(*))), 'n': count(COLUMNS(*))}
    FROM ($known_assets)
    UNION ALL BY NAME
    SELECT 'sensor_readings' AS table_name, {'type': typeof(min(COLUMNS(*))), 'n': count(COLUMNS(*))}
    FROM ($known_readings)
    UNION ALL BY NAME
    SELECT 'maintenance_logs' AS table_name, {'type': typeof(min(COLUMNS(*))), 'n': count(COLUMNS(*))}
    FROM ($known_logs)
    UNION ALL BY NAME
    SELECT 'efficiency_metrics' AS table_name, {'type': typeof(min(COLUMNS(*))), 'n': count(COLUMNS(*))}
    FROM ($monthly_asset_metrics)
)
SELECT table_name, column_name,
       CASE profile.type
           WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(profile.type)
       END AS data_type,
       profile.n AS n_values
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE profile)
