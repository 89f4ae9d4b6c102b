WITH reported AS (
    SELECT asset_id, date, max(exceeded) AS exceeded,
           24 - avg(uptime_hours) FILTER (uptime_hours BETWEEN 0 AND 24) AS hours
    FROM ($rated_readings)
    GROUP BY ALL
), explained AS (
    SELECT *,
           CASE WHEN EXISTS (FROM ($current_repairs) j WHERE j.asset_id = d.asset_id AND j.date = d.date) THEN 'repair'
                WHEN EXISTS (FROM ($current_logs) j WHERE j.asset_id = d.asset_id AND j.date = d.date) THEN 'work'
                WHEN exceeded > 0 THEN 'anomaly'
                ELSE 'unexplained' END AS cause
    FROM ($asset_calendar) d JOIN ($known_assets) USING (asset_id) LEFT JOIN reported USING (asset_id, date)
)
SELECT strftime(date, '%Y-%m') AS month, asset_type, cause, count(hours) AS asset_days,
       coalesce(fsum(hours), 0) AS downtime_hours, coalesce(fsum(hours * capacity_kw), 0) / 1000 AS unavailable_mwh,
       count(*) - count(hours) AS unreported_days, 24 * unreported_days AS unreported_hours
FROM explained
WHERE hours IS DISTINCT FROM 0
GROUP BY 1, 2, 3
