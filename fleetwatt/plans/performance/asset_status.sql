SELECT *,
       CASE WHEN ytd_efficiency_pct >= 78 THEN 'OK'
            WHEN ytd_efficiency_pct >= 70 THEN 'Below threshold'
            WHEN ytd_efficiency_pct < 70 THEN 'Critical (<70%)' END AS status
FROM ($asset_ranking)
