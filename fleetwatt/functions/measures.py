"""SQL aggregate expressions over the monthly metrics, shared by reports and catalog views."""

from fleetwatt.functions.numeric import mean_sql, round_sql, total_sql

# Compare unrounded means at this many decimal places, so floating-point error cannot break a tie.
COMPARISON_DECIMALS = 12

EFFICIENCY_PCT = round_sql(f"{mean_sql('avg_efficiency')} * 100", 2)
EFFICIENCY_SCORE = round_sql(mean_sql("avg_efficiency"), COMPARISON_DECIMALS)
AVAILABILITY_PCT = round_sql(mean_sql("availability_pct"), 2)
CAPACITY_FACTOR_PCT = round_sql(mean_sql("capacity_factor_pct"), 2)
OUTPUT_KWH = total_sql("total_output_kwh", 0)
OUTPUT_MWH = total_sql("total_output_kwh", 2, shift=3)
REGIONAL_OUTPUT_MWH = total_sql("total_output_kwh", 1, shift=3)
COST_CAD = total_sql("total_maintenance_cost", 2)

# Rank ``score`` in buckets of 0.01 percentage points to avoid skew: one asset type is half the fleet.
SCORE_BAND = "if(score IS NULL, -1, floor(least(greatest(score, 0d), 2d) * 10000))"
