-- The jobs whose type is predicted, with their own type where that is valid.
SELECT log_id,
       if(maintenance_type IN ('Preventive', 'Corrective', 'Emergency', 'Inspection'), maintenance_type, NULL)
           AS known_type
FROM ($current_logs)
WHERE known_type IS NULL OR date IS NULL OR date >= DATE '2024-01-01'
