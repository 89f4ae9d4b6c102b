WITH days AS (SELECT *, sum(n_readings) OVER (PARTITION BY asset_id ORDER BY date) AS so_far FROM ($asset_calendar))
SELECT asset_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
       CASE WHEN gap_start = DATE '2023-01-01' AND gap_end = DATE '2024-03-31' THEN 'silent'
            WHEN gap_start = DATE '2023-01-01' THEN 'leading'
            WHEN gap_end = DATE '2024-03-31' THEN 'trailing'
            ELSE 'outage' END AS kind
FROM days
WHERE n_readings = 0
GROUP BY asset_id, so_far
