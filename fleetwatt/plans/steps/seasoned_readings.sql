-- Every reading of a registered asset, with its seasonal factor and the efficiency expected of it.
WITH factored AS (
    SELECT *, avg(efficiency) OVER (PARTITION BY asset_id) AS base,
           CASE asset_type
               WHEN 'Wind Turbine' THEN 1 + 0.15 * cos(2 * pi() * (dayofyear(date) - 30) / 365)
               WHEN 'Solar Array' THEN 1 + 0.25 * sin(2 * pi() * (dayofyear(date) - 80) / 365)
               ELSE 1
           END AS seasonal_factor
    FROM ($rated_readings) JOIN ($known_assets) USING (asset_id)
)
SELECT *,
       CASE WHEN base * seasonal_factor < 0.1 THEN 0.1 WHEN base * seasonal_factor > 1 THEN 1
            ELSE base * seasonal_factor END AS expected_efficiency
FROM factored
