WITH first_versions AS (
    SELECT table_name, (received_at::DATE - date)::INT AS delay_days
    FROM (
        SELECT 'sensor_readings' AS table_name, reading_id AS id, date, received_at FROM sensor_readings
        UNION ALL SELECT 'maintenance_logs', log_id, date, received_at FROM maintenance_logs
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY received_at) = 1
)
SELECT DISTINCT table_name, delay_days, count(*) OVER (PARTITION BY table_name, delay_days) AS n_records,
       100 * cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS arrived_pct
FROM first_versions
WHERE delay_days IS NOT NULL
