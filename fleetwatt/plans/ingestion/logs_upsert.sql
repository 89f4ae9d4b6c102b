WITH seen AS (
    SELECT log_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           min(received_at) FILTER (resolved) AS first_resolved_at
    FROM maintenance_logs GROUP BY ALL
)
SELECT * EXCLUDE (received_at) FROM ($current_logs) JOIN seen USING (log_id)
