SELECT month, asset_type,
       round(avg(pct)::DECIMAL(28, 10), 2)::DOUBLE AS avg_efficiency_pct,
       round(sum(kwh) * 0.001, 2)::DOUBLE AS output_mwh,
       round(avg(up)::DECIMAL(28, 10), 2)::DOUBLE AS availability_pct,
       round(avg(used)::DECIMAL(28, 10), 2)::DOUBLE AS capacity_factor_pct,
       sum(events)::BIGINT AS maintenance_events,
       round(sum(cost), 2)::DOUBLE AS maintenance_cost_cad
FROM ($decimal_metrics)
GROUP BY ALL ORDER BY ALL
