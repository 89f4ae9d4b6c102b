SELECT asset_id, asset_type, region,
       round(avg(pct)::DECIMAL(28, 10), 2)::DOUBLE AS ytd_avg_efficiency_pct,
       round(sum(kwh))::DOUBLE AS ytd_output_kwh,
       sum(events)::BIGINT AS ytd_maintenance_events,
       round(sum(cost), 2)::DOUBLE AS ytd_maintenance_cost_cad,
       round(avg(up)::DECIMAL(28, 10), 2)::DOUBLE AS ytd_availability_pct,
       rank() OVER (PARTITION BY asset_type ORDER BY avg(pct)::DECIMAL(28, 10) NULLS FIRST) AS efficiency_rank_asc
FROM ($decimal_metrics)
GROUP BY 1, 2, 3
