WITH jobs AS (
    SELECT *, EXISTS (
        FROM ($current_repairs) repair WHERE repair.asset_id = job.asset_id AND repair.date - job.date BETWEEN 1 AND 30
    ) AS relapsed
    FROM ($current_logs) job
)
SELECT technician, count(*) AS jobs, count(DISTINCT asset_id) AS assets_served,
       median(duration_hours) AS median_hours, 100 * count(*) FILTER (resolved) / count(*) AS resolution_rate_pct,
       count(*) FILTER (relapsed) AS repaired_again
FROM jobs
WHERE technician IS NOT NULL
GROUP BY ALL
