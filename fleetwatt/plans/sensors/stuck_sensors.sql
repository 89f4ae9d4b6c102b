WITH steady AS (
    SELECT asset_id, sensor, date, min(value) AS stuck_value
    FROM ($known_readings) UNPIVOT (value FOR sensor IN (temperature_c, vibration_mm))
    WHERE asset_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT value) = 1
), marked AS (
    SELECT *, (lag(date) OVER days = date - 1 AND lag(stuck_value) OVER days = stuck_value) IS NOT TRUE AS opens
    FROM steady WINDOW days AS (PARTITION BY asset_id, sensor ORDER BY date)
), runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY asset_id, sensor ORDER BY date) AS run FROM marked
)
SELECT asset_id, sensor, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, stuck_value
FROM runs
GROUP BY asset_id, sensor, run, stuck_value HAVING n_days >= 5
