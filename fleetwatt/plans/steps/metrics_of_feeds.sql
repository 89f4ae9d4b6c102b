-- The monthly metrics of whatever the enclosing statement has named `readings` and `logs`.
WITH measured AS (
    SELECT asset_id, strftime(date, '%Y-%m') AS month,
           avg(efficiency::DECIMAL(28, 9)) AS avg_efficiency,
           coalesce(sum(output_kw::DECIMAL(28, 9)), 0)::DOUBLE AS total_output_kwh,
           avg(uptime_hours::DECIMAL(28, 9)) AS avg_uptime,
           max(output_kw) AS peak_output_kw
    FROM readings WHERE date IS NOT NULL GROUP BY ALL
), worked AS (
    SELECT asset_id, strftime(date, '%Y-%m') AS month, count(*) AS events,
           sum(cost_cad::DECIMAL(28, 9)) AS cost, sum(duration_hours::DECIMAL(28, 9)) AS hours
    FROM logs GROUP BY ALL
)
SELECT measured.*,
       coalesce(events, 0) AS maintenance_events,
       coalesce(cost, 0)::DOUBLE AS total_maintenance_cost,
       coalesce(hours, 0)::DOUBLE AS maintenance_hours,
       asset_type, region, capacity_kw,
       round_even((avg_uptime / 24 * 100)::DECIMAL(28, 10), 2)::DOUBLE AS availability_pct,
       round_even((total_output_kwh / nullif(capacity_kw * 720, 0) * 100)::DECIMAL(28, 10), 2)::DOUBLE
           AS capacity_factor_pct
FROM measured LEFT JOIN worked USING (asset_id, month) JOIN ($known_assets) USING (asset_id)
