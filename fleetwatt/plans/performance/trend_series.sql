SELECT * FROM (SELECT month, asset_type, output_mwh, avg_efficiency_pct, availability_pct FROM ($monthly_trend))
UNPIVOT INCLUDE NULLS (value FOR metric IN (output_mwh, avg_efficiency_pct, availability_pct))
