SELECT DISTINCT log_id, asset_id, repair.date AS repair_date, alert.date AS alert_date,
       (repair.date - alert.date)::INT AS lead_days
FROM maintenance_logs repair JOIN ($rated_readings) alert USING (asset_id)
WHERE exceeded = 2 AND maintenance_type IN ('Corrective', 'Emergency') AND lead_days BETWEEN 0 AND 7
