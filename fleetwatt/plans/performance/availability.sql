SELECT asset_id, month, avg_uptime, availability_pct FROM ($monthly_asset_metrics)
