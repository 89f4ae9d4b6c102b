SELECT 'asset_type' AS rule, count(*) AS n_rows
FROM assets WHERE asset_type NOT IN ('Wind Turbine', 'Solar Array', 'Substation')
UNION ALL
SELECT 'maintenance_type', count(*)
FROM maintenance_logs WHERE maintenance_type NOT IN ('Preventive', 'Corrective', 'Emergency', 'Inspection')
UNION ALL
SELECT 'efficiency_range', count(*) FROM ($known_readings) WHERE efficiency < 0 OR efficiency > 1
UNION ALL
SELECT 'wind_speed_non_turbine', count(rated_wind_speed_ms) FROM ($known_assets) WHERE asset_type <> 'Wind Turbine'
