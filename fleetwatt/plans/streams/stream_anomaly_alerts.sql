SELECT DISTINCT reading_id, received_at, asset_id, date, asset_type, region, risk_level
FROM ($rated_readings) JOIN assets USING (asset_id)
WHERE exceeded > 0
