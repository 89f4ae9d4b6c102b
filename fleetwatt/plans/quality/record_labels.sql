SELECT 'filing' AS record_type, asset_id[5:]::BIGINT::VARCHAR AS record_id, asset_id AS label FROM ($asset_register)
UNION ALL SELECT 'reading', reading_id, asset_id || strftime(date, '-%Y%m%d') FROM sensor_readings
UNION ALL SELECT 'log', log_id, standard_note FROM ($standard_notes)
