SELECT reading_id, received_at, asset_id || strftime(date, '-%Y%m%d') AS derived_id,
       CASE WHEN derived_id IS NULL THEN 'underivable'
            WHEN starts_with(reading_id, derived_id || '-') THEN 'suffixed'
            ELSE 'different' END AS finding
FROM sensor_readings
WHERE derived_id IS DISTINCT FROM reading_id
