-- The newest version of each maintenance job.
SELECT * FROM ($known_logs)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY received_at DESC) = 1
