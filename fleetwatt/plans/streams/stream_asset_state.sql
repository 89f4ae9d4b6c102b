SELECT asset_id, reading_id, date, efficiency, temperature_c, vibration_mm, risk_level,
       max(date) FILTER (exceeded = 2) OVER (PARTITION BY asset_id) AS last_high_risk_date
FROM ($rated_readings) JOIN assets USING (asset_id)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY date DESC, received_at DESC, reading_id DESC) = 1
