-- Every reading with NaN as null.
SELECT * REPLACE (
    nullif(output_kw::VARCHAR, 'nan')::DOUBLE AS output_kw,
    nullif(efficiency::VARCHAR, 'nan')::DOUBLE AS efficiency,
    nullif(temperature_c::VARCHAR, 'nan')::DOUBLE AS temperature_c,
    nullif(vibration_mm::VARCHAR, 'nan')::DOUBLE AS vibration_mm,
    nullif(uptime_hours::VARCHAR, 'nan')::DOUBLE AS uptime_hours
)
FROM sensor_readings
