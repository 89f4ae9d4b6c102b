WITH days AS (
    SELECT *, median(daily_efficiency) OVER (PARTITION BY date, region, asset_type) AS peer_median
    FROM ($daily_efficiency)
)
SELECT asset_id, strftime(date, '%Y-%m') AS month, count(*) AS days_compared,
       avg(daily_efficiency) AS own_efficiency, avg(peer_median) AS peer_efficiency,
       own_efficiency / nullif(peer_efficiency, 0) AS peer_ratio
FROM days
GROUP BY 1, 2
