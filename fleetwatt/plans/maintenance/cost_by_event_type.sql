WITH spend AS (SELECT maintenance_type, sum(cost_cad::DECIMAL(28, 9)) AS cost FROM ($known_logs) GROUP BY ALL)
SELECT maintenance_type, round(cost, 2)::DOUBLE AS total_cost_cad,
       round((100 * cost / nullif(sum(cost) OVER (), 0))::DECIMAL(28, 10), 2)::DOUBLE AS cost_share_pct
FROM spend
