"""Incrementally update monthly metrics for late-arriving and corrected rows, without a full rebuild."""

from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.functions.dates import in_months, month_label, month_start
from fleetwatt.functions.membership import bloom_might_contain
from fleetwatt.jobs.merging import CurrentJobs, CurrentReadings
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.rollup import (
    ASSET_MONTH,
    monthly_asset_metrics,
    filter_with_asset_and_date,
)
from fleetwatt.session import run_concurrently, small_splits
from fleetwatt.sources.schemas import ASSETS
from fleetwatt.sources.stored import StoredTable

_ASSET_MONTH_KEY = ["asset_id", "first_day"]


class IncrementalMetrics:
    """Monthly metrics over the latest version of every reading and log, stored with their inputs in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.register = StoredTable(spark, f"{folder}/assets")
        self.readings = CurrentReadings(spark, f"{folder}/sensor_readings")
        self.jobs = CurrentJobs(spark, f"{folder}/maintenance_logs")
        self.metrics = StoredTable(
            spark, f"{folder}/efficiency_metrics", F.col("month")
        )
        self.stale = StoredTable(spark, f"{folder}/stale_asset_months")
        self._noting_stale = Lock()

    def apply(self, assets: DataFrame, readings: DataFrame, logs: DataFrame) -> None:
        """Apply the current asset register snapshot and one batch, recomputing only the affected asset-months.

        These are the asset-months that an incoming row moves into or out of, plus all months of any asset whose
        register entry changed. They are marked stale before each input is overwritten, and the stale table is
        cleared last, so the next run completes any work left by an interrupted one.
        """
        register_df = assets.select(*ASSETS.required)
        is_first_load = not self.metrics.exists()
        if not is_first_load:
            self._note_amended(register_df)

        def upsert_batch(
            table: CurrentReadings | CurrentJobs, batch_df: DataFrame
        ) -> None:
            if is_first_load:
                table.apply(batch_df)
            else:
                table.apply(
                    batch_df,
                    lambda stored_df: self._note_stale(
                        _asset_months(stored_df), _asset_months(batch_df)
                    ),
                )

        # Keep the split size override for all three writes, or the first to finish would reset it for the others.
        with small_splits(self.spark):
            run_concurrently(
                self.spark,
                partial(self.register.replace, register_df),
                partial(upsert_batch, self.readings, readings),
                partial(upsert_batch, self.jobs, logs),
            )
        if is_first_load:
            self.metrics.replace(
                monthly_asset_metrics(
                    register_df, self.readings.read(), self.jobs.read()
                )
            )
        elif self.stale.exists():
            self._recompute_stale(register_df)
            self.stale.clear()

    def _note_amended(self, register_df: DataFrame) -> None:
        changed_df = (
            self.register.read()
            .union(register_df)
            .groupBy(*register_df.columns)
            .count()
            .filter("count = 1")
        )
        if not changed_df.isEmpty():
            self._note_stale(
                _asset_months(self.readings.read())
                .distinct()
                .join(changed_df, "asset_id", "left_semi")
            )

    def _note_stale(self, *asset_month_dfs: DataFrame) -> None:
        """Mark asset-months as stale. The feeds are merged concurrently, so a lock serializes these updates."""
        with self._noting_stale:
            existing_dfs = [self.stale.read()] if self.stale.exists() else []
            self.stale.replace(
                union_by_name([*asset_month_dfs, *existing_dfs]).distinct()
            )

    def _recompute_stale(self, register_df: DataFrame) -> None:
        stale_df = self.stale.read().withColumn("month", month_label("first_day"))
        months = self.metrics.partitions_of(stale_df)
        if not months:
            return

        # The date range predicates are pushed down to the Parquet scan, which skips files from other months.
        month_filter = in_months(date.fromisoformat(f"{month}-01") for month in months)
        might_be_stale = bloom_might_contain(
            stale_df, _ASSET_MONTH_KEY, sum(months.values())
        )

        def read_stale_candidates(table: StoredTable, *measure_cols: str) -> DataFrame:
            df = (
                table.read()
                .filter(month_filter)
                .withColumn("first_day", month_start("date"))
            )
            return df.filter(might_be_stale).select("asset_id", "date", *measure_cols)

        # The Bloom filter passes whole asset-months, so its few false positives can be dropped after aggregation.
        recomputed_df = monthly_asset_metrics(
            register_df,
            read_stale_candidates(
                self.readings, "efficiency", "output_kw", "uptime_hours"
            ),
            read_stale_candidates(self.jobs, "cost_cad", "duration_hours"),
        ).join(stale_df, ASSET_MONTH, "left_semi")
        unchanged_df = self.metrics.read(months).join(
            stale_df, ASSET_MONTH, "left_anti"
        )
        self.metrics.replace(unchanged_df.unionByName(recomputed_df), months)


def _asset_months(df: DataFrame) -> DataFrame:
    return filter_with_asset_and_date(df).select(
        "asset_id", month_start("date").alias("first_day")
    )
