SELECT count(*) AS emergency_events FROM maintenance_logs WHERE maintenance_type = 'Emergency'
