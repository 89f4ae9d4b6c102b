WITH trials AS (
    SELECT DISTINCT asset_type, sensor,
           unnest(if(sensor = 'vibration_mm', [1, 1.5, 2, 2.5, 3, 4], [55, 60, 65, 70, 75, 80]))::DOUBLE AS alarm_limit
    FROM assets, (VALUES ('temperature_c'), ('vibration_mm')) sensors(sensor)
    WHERE asset_id IN (
        SELECT asset_id FROM (FROM sensor_readings UNION ALL BY NAME FROM ($current_logs)) WHERE date <= '2024-03-31'
    )
), repair_days AS (
    SELECT DISTINCT asset_id, asset_type, date FROM ($current_repairs) JOIN assets USING (asset_id)
    WHERE date <= '2024-03-31'
), alarms AS (
    SELECT DISTINCT asset_type, sensor, alarm_limit, asset_id, date
    FROM (FROM ($known_readings) UNPIVOT (value FOR sensor IN (temperature_c, vibration_mm)))
    JOIN assets USING (asset_id) JOIN trials USING (asset_type, sensor)
    WHERE value > alarm_limit AND date <= '2024-03-31'
), counted AS (
    SELECT t.asset_type, sensor, alarm_limit,
           count(DISTINCT a.asset_id || a.date) AS alarm_days,
           count(DISTINCT r.asset_id || a.date) AS confirmed_days,
           count(*) FILTER (r.date IS NULL AND a.date + 7 > '2024-03-31') AS open_days,
           count(DISTINCT r.asset_id || r.date) AS warned_repairs
    FROM trials t LEFT JOIN alarms a USING (asset_type, sensor, alarm_limit)
    LEFT JOIN repair_days r ON r.asset_id = a.asset_id AND r.date > a.date AND r.date <= a.date + 7
    GROUP BY ALL
)
SELECT c.* EXCLUDE (warned_repairs), 100 * confirmed_days / nullif(alarm_days - open_days, 0) AS precision_pct,
       n AS repairs, warned_repairs, 100 * warned_repairs / nullif(n, 0) AS recall_pct
FROM counted c, (SELECT count(*) AS n FROM repair_days r WHERE r.asset_type = c.asset_type)
