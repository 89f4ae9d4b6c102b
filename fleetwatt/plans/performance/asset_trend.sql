SELECT month, total_output_kwh, avg_efficiency, availability_pct
FROM ($monthly_asset_metrics)
WHERE asset_id = 'WTG-001'
ORDER BY ALL
