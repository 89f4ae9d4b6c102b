SELECT coalesce(strftime(date, '%Y-%m'), 'undated') AS month, count(*) AS n_rows,
       count(DISTINCT asset_id) AS n_assets, coalesce(fsum(output_kw), 0) AS total_output_kwh,
       max(received_at) >= TIMESTAMP '2024-01-01' AS reloaded
FROM ($known_readings)
GROUP BY ALL
