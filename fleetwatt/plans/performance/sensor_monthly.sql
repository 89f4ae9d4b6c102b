SELECT asset_id, strftime(date, '%Y-%m') AS month, count(*) AS n_readings, avg(efficiency) AS avg_efficiency,
       coalesce(fsum(output_kw), 0) AS total_output_kwh, avg(uptime_hours) AS avg_uptime,
       max(output_kw) AS peak_output_kw
FROM ($known_readings)
WHERE asset_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
