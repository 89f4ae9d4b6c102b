SELECT asset_id, date, daily_efficiency, avg(daily_efficiency) OVER last_7 AS efficiency_7d,
       avg(daily_efficiency) OVER last_30 AS efficiency_30d, count(*) OVER last_30 AS days_30d
FROM ($daily_efficiency)
WINDOW last_7 AS (PARTITION BY asset_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY asset_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
