WITH repair_days AS (
    SELECT DISTINCT asset_id, asset_type, date
    FROM ($current_repairs) JOIN assets USING (asset_id)
    WHERE date <= DATE '2024-03-31'
), spells AS (
    SELECT asset_type, lead(date) OVER days IS NOT NULL AS failed,
           (lead(date, 1, DATE '2024-03-31') OVER days - date)::INT AS spell_days
    FROM repair_days WINDOW days AS (PARTITION BY asset_id ORDER BY date)
), steps AS (
    SELECT asset_type, spell_days,
           (SELECT count(*) FROM spells o WHERE o.asset_type = s.asset_type AND o.spell_days >= s.spell_days)
               AS at_risk,
           count(*) AS failures
    FROM spells s WHERE failed GROUP BY 1, 2
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY asset_type ORDER BY spell_days) AS survival FROM steps
