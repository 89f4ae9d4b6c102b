WITH anomalies AS (
    SELECT *, date - dense_rank() OVER (PARTITION BY asset_id ORDER BY date)::INT AS episode
    FROM ($rated_readings) JOIN assets USING (asset_id)
    WHERE exceeded > 0 AND date IS NOT NULL
)
SELECT asset_id, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS n_days,
       count(DISTINCT date) FILTER (exceeded = 2) AS high_risk_days,
       max(vibration_mm) AS peak_vibration_mm, max(temperature_c) AS peak_temperature_c
FROM anomalies
GROUP BY asset_id, episode
