SELECT asset_id, month, total_output_kwh, capacity_kw, capacity_factor_pct FROM ($monthly_asset_metrics)
