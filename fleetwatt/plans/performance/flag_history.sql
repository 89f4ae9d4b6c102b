WITH closes AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-03-01', INTERVAL 1 MONTH)) AS first_day),
seen AS (
    SELECT asset_id, strftime(first_day, '%Y-%m') AS month, avg(efficiency::DECIMAL(28, 9))::DECIMAL(28, 16) AS mean
    FROM ($known_readings) JOIN assets USING (asset_id), closes
    WHERE efficiency IS NOT NULL AND date <= last_day(first_day) AND received_at < last_day(first_day) + 6
    GROUP BY asset_id, first_day, last_day(date)
), checked AS (
    SELECT *, CASE WHEN ytd_efficiency_pct < 70 THEN 'Critical (<70%)'
                   WHEN ytd_efficiency_pct < 78 THEN 'Below threshold' ELSE 'OK' END AS status
    FROM (
        SELECT asset_id, month, round(avg(mean * 100)::DECIMAL(28, 10), 2)::DOUBLE AS ytd_efficiency_pct
        FROM seen GROUP BY ALL
    )
), spells AS (
    SELECT *, lag(status) OVER history AS previous_status, count(*) FILTER (status = 'OK') OVER history AS spell
    FROM checked WINDOW history AS (PARTITION BY asset_id ORDER BY month)
)
SELECT * EXCLUDE (spell),
       if(status = 'OK', NULL, min(month) OVER (PARTITION BY asset_id, spell, status = 'OK')) AS flagged_since
FROM spells
