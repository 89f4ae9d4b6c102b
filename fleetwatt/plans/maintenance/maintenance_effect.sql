SELECT log_id, jobs.asset_id, jobs.date, maintenance_type,
       count(*) FILTER (days.date < jobs.date) AS days_before,
       count(*) FILTER (days.date > jobs.date) AS days_after,
       avg(daily_efficiency) FILTER (days.date < jobs.date) AS efficiency_before,
       avg(daily_efficiency) FILTER (days.date > jobs.date) AS efficiency_after
FROM ($current_logs) jobs
LEFT JOIN ($daily_efficiency) days ON days.asset_id = jobs.asset_id AND abs(days.date - jobs.date) <= 7
WHERE jobs.date IS NOT NULL AND jobs.asset_id IN (SELECT asset_id FROM assets)
GROUP BY ALL
