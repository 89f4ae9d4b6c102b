WITH listed AS ($sensor_anomalies)
SELECT (SELECT count(*) FROM listed) AS total_anomalous_readings,
       (SELECT count(*) FROM listed WHERE risk_level = 'High Risk') AS high_risk_readings,
       count(*) FILTER (exceeded > 0) AS uncapped_anomalous_readings,
       count(*) FILTER (exceeded = 2) AS uncapped_high_risk_readings
FROM ($rated_readings) JOIN assets USING (asset_id)
