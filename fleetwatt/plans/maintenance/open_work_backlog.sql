WITH snapshots AS (
    SELECT strftime(first_day, '%Y-%m') AS month, logs.*
    FROM generate_series(DATE '2023-01-01', DATE '2024-03-01', INTERVAL 1 MONTH) months(first_day)
    JOIN ($known_logs) logs ON received_at < first_day + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY first_day, log_id ORDER BY received_at DESC) = 1
)
SELECT month, region, count(*) AS open_jobs, count(*) FILTER (maintenance_type = 'Emergency') AS open_emergencies,
       coalesce(fsum(cost_cad), 0) AS open_cost_cad, min(date) AS oldest_date
FROM snapshots JOIN assets USING (asset_id)
WHERE resolved IS NOT TRUE
GROUP BY ALL
