SELECT month, count(DISTINCT asset_id) AS assets, 100 * avg(avg_efficiency) AS avg_efficiency_pct,
       fsum(total_output_kwh) AS total_output_kwh, sum(maintenance_events)::BIGINT AS maintenance_events,
       fsum(total_maintenance_cost) AS maintenance_cost_cad
FROM ($metrics_incremental_refresh)
GROUP BY ALL
