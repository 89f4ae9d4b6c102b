SELECT reading_id, received_at, asset_id, date, output_kw, expected_efficiency,
       capacity_kw * expected_efficiency AS expected_output_kw
FROM ($seasoned_readings)
