SELECT * EXCLUDE (line_id, status), line_id
FROM ($readings_csv_load) ANTI JOIN sensor_readings USING (reading_id)
WHERE status = 'ok'
QUALIFY line_id = min(line_id) OVER (PARTITION BY reading_id)
