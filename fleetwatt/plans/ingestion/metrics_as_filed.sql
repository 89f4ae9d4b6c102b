WITH filed AS (
    SELECT m.asset_id, month, version_no, coalesce(h.region, m.region) AS region,
           coalesce(h.capacity_kw, m.capacity_kw) AS capacity_kw, total_output_kwh
    FROM (SELECT *, (month || '-01')::DATE + INTERVAL 1 MONTH AS month_end FROM ($monthly_asset_metrics)) m
    LEFT JOIN ($register_history) h
           ON h.asset_id = m.asset_id AND valid_from < month_end AND coalesce(valid_to, month_end) >= month_end
)
SELECT *,
       round_even((total_output_kwh / nullif(capacity_kw * 720, 0) * 100)::DECIMAL(28, 10), 2)::DOUBLE
           AS capacity_factor_pct
FROM filed
