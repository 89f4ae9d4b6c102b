SELECT region, asset_type, count(DISTINCT asset_id) AS assets,
       round(avg(pct)::DECIMAL(28, 10), 2)::DOUBLE AS avg_efficiency_pct,
       round(sum(kwh) * 0.001, 1)::DOUBLE AS total_output_mwh,
       round(sum(cost), 2)::DOUBLE AS total_cost_cad
FROM ($decimal_metrics)
GROUP BY ALL ORDER BY avg_efficiency_pct DESC NULLS LAST, region, asset_type
