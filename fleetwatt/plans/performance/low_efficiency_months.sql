SELECT asset_id, month, round(round(pct, 10), 2)::DOUBLE AS efficiency_pct
FROM ($decimal_metrics)
WHERE round(pct, 10) < 75
ORDER BY round(pct, 10), asset_id, month
