-- Mean plausible efficiency per registered asset and day.
SELECT asset_id, asset_type, region, date, avg(efficiency) AS daily_efficiency
FROM ($known_readings) JOIN assets USING (asset_id)
WHERE date IS NOT NULL AND efficiency BETWEEN 0 AND 1
GROUP BY ALL
