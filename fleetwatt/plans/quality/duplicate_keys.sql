SELECT rule, key_value, key_date, count(*) AS n_rows
FROM (
    SELECT 'assets.asset_id', asset_id, NULL::DATE FROM assets
    UNION ALL SELECT 'sensor_readings.reading_id', reading_id, NULL FROM sensor_readings
    UNION ALL SELECT 'maintenance_logs.log_id', log_id, NULL FROM maintenance_logs
    UNION ALL SELECT 'sensor_readings.asset_day', asset_id, date FROM sensor_readings WHERE date IS NOT NULL
) AS key_values(rule, key_value, key_date)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING n_rows > 1
