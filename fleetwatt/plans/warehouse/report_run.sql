WITH anomalies AS ($anomaly_summary)
SELECT *,
       (SELECT count(*) FROM ($underperformers)) AS flagged_assets,
       (SELECT total_anomalous_readings FROM anomalies) AS total_anomalous_readings,
       (SELECT high_risk_readings FROM anomalies) AS high_risk_readings
FROM ($fleet_kpis)
