SELECT view_name, n_rows, round(coalesce(cost, 0), 2) AS total_cost_cad
FROM (
    SELECT 'v_fleet_monthly', count(*), fsum(total_maintenance_cost_cad) FROM ($fleet_monthly_view)
    UNION ALL SELECT 'v_asset_efficiency_rank', count(*), fsum(ytd_maintenance_cost_cad) FROM ($efficiency_rank_view)
    UNION ALL SELECT 'v_maintenance_by_type', count(*), fsum(total_cost_cad) FROM ($maintenance_by_type_view)
    UNION ALL SELECT 'v_regional_efficiency', count(*), fsum(total_cost_cad) FROM ($regional_efficiency_view)
) AS totals(view_name, n_rows, cost)
