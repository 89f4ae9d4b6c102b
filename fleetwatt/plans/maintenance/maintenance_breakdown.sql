SELECT * EXCLUDE (avg_cost_per_event_cad, resolved_count),
       round((100 * resolved_count / event_count)::DECIMAL(28, 10), 1)::DOUBLE AS resolution_rate_pct
FROM ($maintenance_by_type_view)
