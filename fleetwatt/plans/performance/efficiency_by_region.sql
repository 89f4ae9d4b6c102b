SELECT region, round(avg(pct)::DECIMAL(28, 10), 2)::DOUBLE AS avg_efficiency_pct
FROM ($decimal_metrics)
GROUP BY ALL
