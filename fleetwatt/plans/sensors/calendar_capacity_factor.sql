WITH days AS (
    SELECT asset_id, date, capacity_kw, 24 * avg(output_kw) AS kwh
    FROM ($known_readings) JOIN ($known_assets) USING (asset_id)
    WHERE date IS NOT NULL AND output_kw IS NOT NULL
    GROUP BY ALL
)
SELECT asset_id, strftime(date, '%Y-%m') AS month, count(*) AS days_reported,
       max(day(last_day(date)))::INT AS calendar_days, fsum(kwh) AS energy_kwh,
       100 * energy_kwh / nullif(max(capacity_kw) * 24 * calendar_days, 0) AS capacity_factor_pct
FROM days
GROUP BY 1, 2
