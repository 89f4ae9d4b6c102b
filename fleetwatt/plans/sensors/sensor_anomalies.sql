SELECT asset_id, date, temperature_c, vibration_mm, efficiency, asset_type, region, risk_level
FROM ($rated_readings) JOIN assets USING (asset_id)
WHERE exceeded > 0
ORDER BY vibration_mm DESC NULLS LAST, temperature_c DESC NULLS LAST, asset_id, date NULLS FIRST, efficiency NULLS FIRST
LIMIT 500
