SELECT printf('%s-%03d', prefix, unit_no) AS asset_id, asset_type, region,
       nullif(capacity_kw::VARCHAR, 'nan')::DOUBLE AS capacity_kw, install_year, manufacturer,
       nullif(rated_wind_speed_ms::VARCHAR, 'nan')::DOUBLE AS rated_wind_speed_ms, received_at
FROM (
    SELECT *, 'WTG' AS prefix, 'Wind Turbine' AS asset_type FROM turbine_register
    UNION ALL BY NAME SELECT *, 'SPV' AS prefix, 'Solar Array' AS asset_type FROM solar_register
    UNION ALL BY NAME SELECT *, 'SUB' AS prefix, 'Substation' AS asset_type FROM substation_register
)
