-- Every log with NaN as null.
SELECT * REPLACE (
    nullif(duration_hours::VARCHAR, 'nan')::DOUBLE AS duration_hours,
    nullif(cost_cad::VARCHAR, 'nan')::DOUBLE AS cost_cad
)
FROM maintenance_logs
