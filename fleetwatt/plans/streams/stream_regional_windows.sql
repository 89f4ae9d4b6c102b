WITH windowed AS (
    SELECT region, exceeded, received_at::DATE - date > 7 AS late, date - unnest(range(7))::INT AS window_start
    FROM ($rated_readings) JOIN assets USING (asset_id)
    WHERE date IS NOT NULL
)
SELECT region, window_start, count(*) FILTER (NOT late) AS timely_readings, count(*) FILTER (late) AS late_readings,
       count(*) FILTER (NOT late AND exceeded > 0) AS anomalous_readings,
       count(*) FILTER (NOT late AND exceeded = 2) AS high_risk_readings
FROM windowed
GROUP BY ALL
