WITH repairs AS (
    SELECT *, nullif(date - lag(date) OVER (PARTITION BY asset_id ORDER BY date), 0) AS gap FROM ($current_repairs)
)
SELECT asset_type, manufacturer, count(DISTINCT asset_id) AS assets, count(log_id) AS repairs,
       avg(gap) AS mean_days_between, avg(duration_hours) AS mean_repair_hours,
       coalesce(fsum(cost_cad), 0) / count(DISTINCT asset_id) AS cost_per_asset_cad
FROM assets LEFT JOIN repairs USING (asset_id)
GROUP BY ALL
