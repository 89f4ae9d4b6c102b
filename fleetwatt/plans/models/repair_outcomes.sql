-- The days that the failure model scores, and whether a repair followed within a week.
SELECT DISTINCT asset_id, date, EXISTS (
    FROM maintenance_logs repair
    WHERE repair.asset_id = reading.asset_id AND repair.date - reading.date BETWEEN 1 AND 7
      AND maintenance_type IN ('Corrective', 'Emergency')
) AS repaired_next_7d
FROM sensor_readings reading JOIN assets USING (asset_id)
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
