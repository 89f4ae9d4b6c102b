WITH readings AS ($current_readings), logs AS ($current_logs)
SELECT * FROM ($metrics_of_feeds)
