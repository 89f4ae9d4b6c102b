-- The assets and days that are forecast, with their baseline and actual output.
WITH days AS (
    SELECT asset_id, date, avg(output_kw) AS actual_kw FROM ($known_readings) JOIN assets USING (asset_id) GROUP BY ALL
), baselines AS (
    SELECT asset_id, avg(actual_kw) AS baseline_kw
    FROM days WHERE date < DATE '2024-01-01' GROUP BY ALL HAVING count(actual_kw) >= 30
)
SELECT asset_id, date, baseline_kw, actual_kw
FROM (SELECT *, DATE '2024-01-01' + unnest(range(91))::INT AS date FROM baselines)
LEFT JOIN days USING (asset_id, date)
