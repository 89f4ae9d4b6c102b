WITH lines AS (
    FROM reading_lines WHERE split_part(line, ',', 1) NOT IN ('reading_id', '"reading_id"')
), checked AS (
    SELECT line_id,
           CASE WHEN len(f) NOT IN (8, 9) THEN 'bad_shape'
                WHEN list_count(f[1:3]) < 3 THEN 'missing_required'
                WHEN strftime(try_cast(f[3] AS DATE), '%Y-%m-%d') IS DISTINCT FROM f[3] THEN 'bad_date'
                WHEN list_bool_or([
                    NOT regexp_full_match(x, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    OR isinf(try_cast(x AS DOUBLE)) FOR x IN f[4:8]
                ]) THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM ($csv_fields)
)
SELECT line_id, status, v[1] AS reading_id, v[2] AS asset_id, v[3]::DATE AS date,
       nullif(v[4], 'NaN')::DOUBLE AS output_kw, nullif(v[5], 'NaN')::DOUBLE AS efficiency,
       nullif(v[6], 'NaN')::DOUBLE AS temperature_c, nullif(v[7], 'NaN')::DOUBLE AS vibration_mm,
       nullif(v[8], 'NaN')::DOUBLE AS uptime_hours
FROM checked
