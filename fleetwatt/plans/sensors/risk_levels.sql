SELECT reading_id, received_at, asset_id, date, risk_level FROM ($rated_readings)
