WITH grid AS (
    SELECT asset_id, unnest(generate_series(DATE '2023-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS date
    FROM assets
)
SELECT asset_id, date, count(reading_id) AS n_readings
FROM grid LEFT JOIN sensor_readings USING (asset_id, date)
GROUP BY ALL
