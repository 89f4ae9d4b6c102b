SELECT * FROM ($monthly_asset_metrics)
