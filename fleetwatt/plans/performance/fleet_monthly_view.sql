SELECT month, asset_type, count(DISTINCT asset_id) AS asset_count,
       round(avg(pct)::DECIMAL(28, 10), 2)::DOUBLE AS avg_efficiency_pct,
       round(sum(kwh))::DOUBLE AS total_output_kwh,
       round(avg(up)::DECIMAL(28, 10), 2)::DOUBLE AS avg_availability_pct,
       round(avg(used)::DECIMAL(28, 10), 2)::DOUBLE AS avg_capacity_factor_pct,
       sum(events)::BIGINT AS total_maintenance_events,
       round(sum(cost), 2)::DOUBLE AS total_maintenance_cost_cad
FROM ($decimal_metrics)
GROUP BY ALL ORDER BY ALL
