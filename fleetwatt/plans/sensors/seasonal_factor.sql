SELECT reading_id, received_at, asset_id, date, asset_type, seasonal_factor FROM ($seasoned_readings)
