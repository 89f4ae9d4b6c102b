-- Current jobs that are dated repairs.
SELECT * FROM ($current_logs) WHERE maintenance_type IN ('Corrective', 'Emergency') AND date IS NOT NULL
