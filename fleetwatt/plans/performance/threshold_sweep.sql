WITH trials AS (
    SELECT ranking.asset_type, capacity_kw, ytd_efficiency_pct, unnest(range(50, 101))::INT AS threshold_pct
    FROM ($asset_ranking) ranking JOIN ($known_assets) USING (asset_id)
    WHERE ytd_efficiency_pct IS NOT NULL
)
SELECT asset_type, threshold_pct, count(*) AS scored_assets,
       count(*) FILTER (ytd_efficiency_pct < threshold_pct) AS flagged_assets,
       coalesce(fsum(capacity_kw) FILTER (ytd_efficiency_pct < threshold_pct), 0) AS flagged_capacity_kw
FROM trials
GROUP BY ALL
