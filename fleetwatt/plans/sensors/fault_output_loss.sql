WITH fault_days AS (
    SELECT asset_id, date, capacity_kw, any_value(expected_efficiency) AS expected, avg(efficiency) AS actual
    FROM ($seasoned_readings)
    WHERE date IS NOT NULL
    GROUP BY ALL HAVING max(exceeded) > 0 AND actual IS NOT NULL
)
SELECT asset_id, count(*) AS fault_days, fsum(capacity_kw * 24 * expected) AS expected_kwh,
       fsum(capacity_kw * 24 * greatest(0, expected - actual)) AS lost_kwh
FROM fault_days
GROUP BY ALL
