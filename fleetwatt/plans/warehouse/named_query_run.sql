WITH served(request_no, query_name, n_rows, total) AS (
    SELECT 1, 'asset_trend', count(*), sum(kwh)::DOUBLE FROM ($decimal_metrics) WHERE asset_id = 'SPV-001'
    UNION ALL SELECT 2, 'underperformers', count(*), fsum(ytd_output_mwh) FROM (
        WITH sensor_readings AS (FROM main.sensor_readings WHERE year(date) = 2023) FROM ($asset_ranking)
    ) WHERE ytd_efficiency_pct < 85
    UNION ALL SELECT 3, 'underperformers', NULL, NULL
    UNION ALL SELECT 4, 'reading_gaps', count(*),
                     sum(least(gap_end, DATE '2024-02-29') - greatest(gap_start, DATE '2023-07-01') + 1)::DOUBLE
              FROM ($reading_gaps) WHERE gap_start <= '2024-02-29' AND gap_end >= '2023-07-01'
    UNION ALL SELECT 5, 'reading_gaps', NULL, NULL
    UNION ALL SELECT 6, 'underperformers', count(*), fsum(ytd_output_mwh) FROM ($underperformers)
)
SELECT request_no, query_name, if(n_rows IS NULL, 'refused', 'done') AS status,
       n_rows, if(n_rows = 0, 0, total) AS total
FROM served
