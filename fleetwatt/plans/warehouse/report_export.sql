SELECT report, n_rows, n_columns, round(coalesce(cost, 0), 2) AS total_cost_cad
FROM (
    SELECT 'report_monthly_trend', count(*), 8, fsum(maintenance_cost_cad) FROM ($monthly_trend)
    UNION ALL SELECT 'report_asset_ranking', count(*), 8, fsum(ytd_cost_cad) FROM ($asset_ranking)
    UNION ALL SELECT 'report_maintenance', count(*), 6, fsum(total_cost_cad) FROM ($maintenance_breakdown)
    UNION ALL SELECT 'report_flags', count(*), 9, fsum(ytd_cost_cad) FROM ($underperformers)
    UNION ALL SELECT 'report_regional', count(*), 6, fsum(total_cost_cad) FROM ($regional_comparison)
) AS reports(report, n_rows, n_columns, cost)
