SELECT asset_id, asset_type, region,
       round(avg(pct)::DECIMAL(28, 10), 2)::DOUBLE AS ytd_efficiency_pct,
       round(sum(kwh) * 0.001, 2)::DOUBLE AS ytd_output_mwh,
       sum(events)::BIGINT AS ytd_maintenance_events,
       round(sum(cost), 2)::DOUBLE AS ytd_cost_cad,
       round(avg(up)::DECIMAL(28, 10), 2)::DOUBLE AS ytd_availability_pct
FROM ($decimal_metrics)
GROUP BY ALL ORDER BY ytd_efficiency_pct NULLS FIRST, asset_id
