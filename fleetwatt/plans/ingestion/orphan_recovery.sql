WITH known AS (SELECT asset_id FROM ($register_merge)),
orphans AS (
    SELECT *, translate(regexp_replace(asset_id, '^ +| +$$', '', 'g'),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS respelled,
           string_split(row_id, '-') AS parts
    FROM (
        SELECT 'sensor_readings' AS table_name, reading_id AS row_id, asset_id FROM ($current_readings)
        UNION ALL SELECT 'maintenance_logs', log_id, asset_id FROM ($current_logs)
    ) ANTI JOIN assets USING (asset_id)
), judged AS (
    SELECT *,
           CASE WHEN asset_id IN (FROM known) THEN 'filed'
                WHEN respelled IN (FROM known) THEN 'respelled'
                WHEN asset_id IS NULL AND table_name = 'sensor_readings' AND len(parts) > 2
                     AND parts[1] || '-' || parts[2] IN (FROM known) THEN 'from_reading_id'
                ELSE 'unmatched' END AS remedy
    FROM orphans
)
SELECT table_name, row_id, asset_id, remedy,
       CASE remedy WHEN 'filed' THEN asset_id WHEN 'respelled' THEN respelled
                   WHEN 'from_reading_id' THEN parts[1] || '-' || parts[2] END AS recovered_asset_id
FROM judged
