WITH sent AS (
    SELECT strftime(received_at, '%Y-%m') AS month, asset_id, count(*) AS n
    FROM sensor_readings WHERE asset_id IS NOT NULL GROUP BY ALL
)
SELECT month, asset_id, (sum(n) OVER (PARTITION BY month))::BIGINT AS month_rows, n AS estimated_rows
FROM sent
QUALIFY 100 * n >= month_rows
