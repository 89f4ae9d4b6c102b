SELECT nullif(log_id, '') AS log_id, nullif(asset_id, '') AS asset_id, date,
       nullif(maintenance_type, '') AS maintenance_type, duration_hours, cost_cad,
       nullif(technician, '') AS technician, resolved, nullif(notes, '') AS notes, strftime(date, '%Y-%m') AS month
FROM ($known_logs)
