"""The four analytical views, defined in Spark SQL because a catalog can only persist views as SQL.

``{assets}``, ``{maintenance_logs}`` and ``{efficiency_metrics}`` are placeholders for the table names.
"""

from fleetwatt.functions import measures
from fleetwatt.functions.numeric import round_sql, sum_sql, total_sql

FLEET_MONTHLY = f"""
SELECT month, asset_type,
       count(*) AS asset_count,
       {measures.EFFICIENCY_PCT} AS avg_efficiency_pct,
       {measures.OUTPUT_KWH} AS total_output_kwh,
       {measures.AVAILABILITY_PCT} AS avg_availability_pct,
       {measures.CAPACITY_FACTOR_PCT} AS avg_capacity_factor_pct,
       sum(maintenance_events) AS total_maintenance_events,
       {measures.COST_CAD} AS total_maintenance_cost_cad
FROM {{efficiency_metrics}}
GROUP BY month, asset_type
ORDER BY month, asset_type
"""

# Rank within each score band, then offset by the row count of the lower bands. Ties are salted to avoid skew.
ASSET_EFFICIENCY_RANK = f"""
WITH totals AS (
    SELECT asset_id, asset_type, region,
           {measures.EFFICIENCY_PCT} AS ytd_avg_efficiency_pct,
           {measures.OUTPUT_KWH} AS ytd_output_kwh,
           sum(maintenance_events) AS ytd_maintenance_events,
           {measures.COST_CAD} AS ytd_maintenance_cost_cad,
           {measures.AVAILABILITY_PCT} AS ytd_availability_pct,
           struct(asset_type, {measures.EFFICIENCY_SCORE} AS score, pmod(hash(asset_id), 1024) AS lot) AS level
    FROM {{efficiency_metrics}}
    GROUP BY asset_id, asset_type, region
), levels AS (
    SELECT *, {measures.SCORE_BAND} AS band
    FROM (SELECT level, level.asset_type, level.score, count(*) AS tied FROM totals GROUP BY level)
), bands AS (
    SELECT asset_type, band, sum(sum(tied)) OVER (PARTITION BY asset_type ORDER BY band) - sum(tied) AS below
    FROM levels
    GROUP BY asset_type, band
), ranks AS (
    SELECT level,
           below + 1 + sum(tied) OVER (PARTITION BY asset_type, band ORDER BY score)
               - sum(tied) OVER (PARTITION BY asset_type, band, score) AS efficiency_rank_asc
    FROM levels JOIN bands USING (asset_type, band)
)
SELECT * EXCEPT (level) FROM totals JOIN ranks USING (level)
"""

MAINTENANCE_BY_TYPE = f"""
WITH per_asset AS (
    SELECT asset_id, maintenance_type, count(*) AS events, count_if(resolved) AS resolved,
           {sum_sql("duration_hours")} AS hours, count(nanvl(duration_hours, NULL)) AS timed,
           {sum_sql("cost_cad")} AS cost, count(nanvl(cost_cad, NULL)) AS billed
    FROM {{maintenance_logs}}
    GROUP BY asset_id, maintenance_type
)
SELECT asset_type, maintenance_type,
       sum(events) AS event_count,
       {round_sql(sum_sql("hours", "sum(timed)"), 1)} AS avg_duration_hrs,
       {total_sql("cost", 2)} AS total_cost_cad,
       {round_sql(sum_sql("cost", "sum(billed)"), 2)} AS avg_cost_per_event_cad,
       sum(resolved) AS resolved_count
FROM per_asset JOIN {{assets}} USING (asset_id)
GROUP BY asset_type, maintenance_type
ORDER BY total_cost_cad DESC, asset_type, maintenance_type
"""

REGIONAL_EFFICIENCY = f"""
SELECT region, asset_type,
       count(DISTINCT asset_id) AS asset_count,
       {measures.EFFICIENCY_PCT} AS avg_efficiency_pct,
       {measures.REGIONAL_OUTPUT_MWH} AS total_output_mwh,
       {measures.COST_CAD} AS total_cost_cad
FROM {{efficiency_metrics}}
GROUP BY region, asset_type
ORDER BY avg_efficiency_pct DESC, region, asset_type
"""

VIEWS = {
    "v_fleet_monthly": FLEET_MONTHLY,
    "v_asset_efficiency_rank": ASSET_EFFICIENCY_RANK,
    "v_maintenance_by_type": MAINTENANCE_BY_TYPE,
    "v_regional_efficiency": REGIONAL_EFFICIENCY,
}
