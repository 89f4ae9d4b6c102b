-- The monthly metrics as decimals, so that sums of them are exact.
SELECT asset_id, month, asset_type, region, capacity_kw, maintenance_events AS events,
       avg_efficiency::DECIMAL(28, 16) * 100 AS pct,
       total_output_kwh::DECIMAL(28, 6) AS kwh,
       total_maintenance_cost::DECIMAL(28, 6) AS cost,
       availability_pct::DECIMAL(28, 2) AS up,
       capacity_factor_pct::DECIMAL(28, 2) AS used
FROM ($monthly_asset_metrics)
