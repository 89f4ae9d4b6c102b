WITH versions AS (
    SELECT DISTINCT *, date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 5 DAYS AS closes FROM ($known_readings)
), checked AS (
    SELECT *,
           received_at = (
               SELECT max(received_at) FROM versions o WHERE o.reading_id = v.reading_id AND o.received_at < v.closes
           ) AS at_close,
           received_at = max(received_at) OVER (PARTITION BY reading_id) AS at_end
    FROM versions v
)
SELECT strftime(date, '%Y-%m') AS month, asset_type,
       count(*) FILTER (at_close) AS closed_readings, count(*) FILTER (at_end) AS final_readings,
       coalesce(fsum(output_kw) FILTER (at_close), 0) AS closed_output_kwh,
       coalesce(fsum(output_kw) FILTER (at_end), 0) AS final_output_kwh
FROM checked JOIN assets USING (asset_id)
WHERE date IS NOT NULL AND (at_close OR at_end)
GROUP BY ALL
