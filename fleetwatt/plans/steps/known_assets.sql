-- The register with NaN as null. NaN is tested as text, since DuckDB trusts Parquet statistics that omit it.
SELECT * REPLACE (
    nullif(capacity_kw::VARCHAR, 'nan')::DOUBLE AS capacity_kw,
    nullif(rated_wind_speed_ms::VARCHAR, 'nan')::DOUBLE AS rated_wind_speed_ms
)
FROM assets
