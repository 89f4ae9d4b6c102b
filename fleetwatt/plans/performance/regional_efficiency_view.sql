SELECT * RENAME (assets AS asset_count) FROM ($regional_comparison)
