SELECT round_even(coalesce(sum(kwh), 0) * 0.001, 1)::DOUBLE AS total_output_mwh,
       round_even(avg(pct)::DECIMAL(28, 10), 2)::DOUBLE AS avg_fleet_efficiency,
       round_even(avg(up)::DECIMAL(28, 10), 2)::DOUBLE AS avg_availability_pct,
       round_even(coalesce(sum(cost), 0), 2)::DOUBLE AS total_maintenance_cost,
       count(DISTINCT asset_id) AS total_assets
FROM ($decimal_metrics)
