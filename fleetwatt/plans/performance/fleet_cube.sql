SELECT region, asset_type, month, count(DISTINCT asset_id) AS assets, avg(pct) AS avg_efficiency_pct,
       sum(kwh)::DOUBLE AS total_output_kwh, sum(cost)::DOUBLE AS total_cost_cad
FROM ($decimal_metrics)
GROUP BY CUBE (region, asset_type, month)
HAVING count(*) > 0
