WITH readings AS ($known_readings), logs AS ($known_logs)
SELECT * FROM ($metrics_of_feeds)
