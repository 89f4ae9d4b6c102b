-- The profiles that are clustered.
SELECT *
FROM (
    SELECT asset_id, avg(efficiency) AS avg_efficiency, avg(temperature_c) AS avg_temperature_c,
           avg(vibration_mm) AS avg_vibration_mm, avg(uptime_hours) AS avg_uptime
    FROM ($known_readings) JOIN assets USING (asset_id)
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
