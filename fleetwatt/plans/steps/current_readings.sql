-- The newest version of each reading.
SELECT * FROM ($known_readings)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1
