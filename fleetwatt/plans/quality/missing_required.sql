WITH required(table_name, column_names) AS (
    VALUES ('assets', ['asset_id', 'asset_type', 'region', 'capacity_kw']),
           ('sensor_readings', ['reading_id', 'asset_id', 'date']),
           ('maintenance_logs', ['log_id', 'asset_id', 'date'])
)
SELECT table_name, column_name, n_rows - n_values AS n_null
FROM required JOIN ($typed_tables) USING (table_name) JOIN ($table_row_counts) USING (table_name)
WHERE list_contains(column_names, column_name)
