WITH marked AS (
    SELECT *, coalesce(date - lag(date) OVER (PARTITION BY asset_id ORDER BY date) > 3, true) AS opens
    FROM ($rated_readings)
    WHERE exceeded > 0 AND asset_id IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY asset_id ORDER BY date) AS incident FROM marked
)
SELECT asset_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_readings,
       count(*) FILTER (exceeded = 2) AS high_risk_readings
FROM numbered
GROUP BY asset_id, incident
