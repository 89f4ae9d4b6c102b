SELECT 'fleet_kpis' AS panel, count(*) AS n_rows FROM ($fleet_kpis)
UNION ALL SELECT 'trend_series', count(*) FROM ($trend_series)
UNION ALL SELECT 'asset_status', count(*) FROM ($asset_status)
UNION ALL SELECT 'underperformers', count(*) FROM ($underperformers)
UNION ALL SELECT 'cost_by_event_type', count(*) FROM ($cost_by_event_type)
UNION ALL SELECT 'efficiency_by_region', count(*) FROM ($efficiency_by_region)
