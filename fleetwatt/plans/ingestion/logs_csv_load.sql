WITH lines AS (
    FROM log_lines WHERE split_part(line, ',', 1) NOT IN ('log_id', '"log_id"')
), checked AS (
    SELECT line_id,
           CASE WHEN len(f) NOT IN (9, 10) THEN 'bad_shape'
                WHEN list_count(f[1:3]) < 3 THEN 'missing_required'
                WHEN strftime(try_cast(f[3] AS DATE), '%Y-%m-%d') IS DISTINCT FROM f[3] THEN 'bad_date'
                WHEN list_bool_or([
                    NOT regexp_full_match(x, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    OR isinf(try_cast(x AS DOUBLE)) FOR x IN f[5:6]
                ]) THEN 'bad_number'
                WHEN lower(f[8]) NOT IN ('1', 'true', '0', 'false') THEN 'bad_boolean'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM ($csv_fields)
)
SELECT line_id, status, v[1] AS log_id, v[2] AS asset_id, v[3]::DATE AS date, v[4] AS maintenance_type,
       nullif(v[5], 'NaN')::DOUBLE AS duration_hours, nullif(v[6], 'NaN')::DOUBLE AS cost_cad,
       v[7] AS technician, v[8]::BOOLEAN AS resolved, v[9] AS notes
FROM checked
