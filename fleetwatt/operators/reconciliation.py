"""Reconcile reported figures against the raw feeds and against earlier reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatt.functions.dates import received_date, month_label, month_start
from fleetwatt.functions.numeric import exact_sum, sum_or_zero
from fleetwatt.functions.rules import first_matching_rule
from fleetwatt.operators.reshape import union_by_name, union_with_source
from fleetwatt.operators.rollup import ASSET_MONTH, filter_with_asset_and_date
from fleetwatt.operators.versions import versions_by_period
from fleetwatt.sources.schemas import LOGS, READINGS, Table

# A month is closed this many days after its end.
CLOSING_DAYS = 5


def cost_reconciliation(
    assets: DataFrame, readings: DataFrame, logs: DataFrame
) -> DataFrame:
    """Break down log counts and cost by the first reason that excludes them from the fleet KPIs.

    The maintenance breakdown reports the last three buckets; the KPIs report only ``counted``.
    """
    month = month_start("date").alias("month")
    monthly_costs = logs.groupBy("asset_id", month).agg(
        F.count("*").alias("logs"), exact_sum("cost_cad").alias("cost")
    )
    reported_months = (
        filter_with_asset_and_date(readings)
        .select("asset_id", month)
        .distinct()
        .withColumn("reported", F.lit(True))
    )
    registered_assets = assets.select("asset_id", F.lit(True).alias("registered"))
    bucket_rules = {
        "no_asset": F.col("asset_id").isNull(),
        "unknown_asset": F.col("registered").isNull(),
        "no_date": F.col("month").isNull(),
        "no_readings": F.col("reported").isNull(),
        "counted": F.lit(True),
    }
    classified_costs = (
        monthly_costs.join(reported_months, ASSET_MONTH, "left")
        .join(registered_assets, "asset_id", "left")
        .select(first_matching_rule(bucket_rules).alias("bucket"), "logs", "cost")
    )
    all_buckets = (
        logs.sparkSession.tvf.explode(F.lit(list(bucket_rules)))
        .toDF("bucket")
        .withColumn("logs", F.lit(0))
    )
    return (
        union_by_name([classified_costs, all_buckets])
        .groupBy("bucket")
        .agg(F.sum("logs").alias("n_logs"), sum_or_zero("cost").alias("total_cost_cad"))
    )


def late_restatements(
    assets: DataFrame, readings: DataFrame, closing_days: int = CLOSING_DAYS
) -> DataFrame:
    """Compare reading count and output as of month close with their current values, per month and asset type."""
    month = month_start("date")
    versions = versions_by_period(
        readings.select(
            "reading_id", "asset_id", month.alias("month"), "output_kw", "received_at"
        ),
        "reading_id",
        month_start(F.date_sub(received_date(), closing_days)),
    )
    is_final = F.col("until_period").isNull()
    valid_at_close = (F.col("from_period") <= F.col("month")) & (
        is_final | (F.col("month") < F.col("until_period"))
    )
    per_asset = (
        versions.withColumns({"at_close": valid_at_close, "is_final": is_final})
        .filter(F.col("month").isNotNull() & (valid_at_close | is_final))
        .groupBy(*ASSET_MONTH)
        .agg(
            F.count_if("at_close").alias("closed"),
            F.count_if("is_final").alias("final"),
            exact_sum("if(at_close, output_kw, NULL)").alias("closed_output"),
            exact_sum("if(is_final, output_kw, NULL)").alias("final_output"),
        )
    )
    return (
        per_asset.join(assets, "asset_id")
        .groupBy("month", "asset_type")
        .agg(
            F.sum("closed").alias("closed_readings"),
            F.sum("final").alias("final_readings"),
            sum_or_zero("closed_output").alias("closed_output_kwh"),
            sum_or_zero("final_output").alias("final_output_kwh"),
        )
        .withColumn("month", month_label("month"))
    )


def delivery_delays(readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Count each feed's records by days from event date to first arrival, with a cumulative percentage.

    This shows how long a month must stay open to be nearly complete. Records whose first version has a
    null date are excluded.
    """

    def count_by_delay(table: Table, df: DataFrame) -> DataFrame:
        delay = F.min_by(F.datediff(received_date(), "date"), "received_at")
        record_delays = (
            df.groupBy(table.id_column).agg(delay.alias("delay_days")).dropna()
        )
        return record_delays.groupBy("delay_days").agg(F.count("*").alias("n_records"))

    counts = union_with_source(
        {
            READINGS.name: count_by_delay(READINGS, readings),
            LOGS.name: count_by_delay(LOGS, logs),
        },
        "table_name",
    )
    # Each feed is already aggregated to one row per delay, so the date range bounds the window partition size.
    feed_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("n_records").over(
        feed_window.orderBy("delay_days")
    ) / F.sum("n_records").over(feed_window)
    return counts.withColumn("arrived_pct", cumulative_share * 100)
