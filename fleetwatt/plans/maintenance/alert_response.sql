WITH alerts AS (
    SELECT DISTINCT asset_id, date AS alert_date
    FROM ($rated_readings) JOIN assets USING (asset_id)
    WHERE exceeded = 2 AND date IS NOT NULL
)
SELECT alerts.asset_id, alert_date, log_id, date AS repair_date, (date - alert_date)::INT AS response_days
FROM alerts
LEFT JOIN ($current_repairs) repairs ON repairs.asset_id = alerts.asset_id AND date - alert_date BETWEEN 0 AND 14
QUALIFY row_number() OVER (PARTITION BY alerts.asset_id, alert_date ORDER BY date, log_id) = 1
