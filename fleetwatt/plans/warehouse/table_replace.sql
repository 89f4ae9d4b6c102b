SELECT * FROM ($current_logs)
