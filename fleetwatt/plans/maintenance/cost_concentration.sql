WITH spend AS (
    SELECT asset_id, round(sum(cost_cad::DECIMAL(28, 9)), 2) AS cost
    FROM ($current_logs) JOIN assets USING (asset_id)
    GROUP BY ALL HAVING cost > 0
)
SELECT asset_id, cost::DOUBLE AS total_cost_cad, row_number() OVER ranked AS cost_rank,
       (sum(cost) OVER ranked)::DOUBLE AS running_cost_cad,
       (100 * sum(cost) OVER ranked / sum(cost) OVER ())::DOUBLE AS running_share_pct
FROM spend
WINDOW ranked AS (ORDER BY cost DESC, asset_id)
