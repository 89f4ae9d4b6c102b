"""Live asset status board: the latest reading and risk level for each asset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatt.domain import DEFAULT_LIMITS, AlarmLimits
from fleetwatt.functions.risk import is_high_risk, risk_level
from fleetwatt.operators.rollup import filter_with_asset_and_date
from fleetwatt.session import cached
from fleetwatt.sources.layouts import serial_block
from fleetwatt.sources.schemas import nan_to_null
from fleetwatt.sources.stored import StoredTable
from fleetwatt.streaming.feeds import start_foreach_batch


def read_board(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the asset state table maintained by ``start_asset_state``."""
    return _board_table(spark, output_dir).read().drop("received_at")


def start_asset_state(
    assets: DataFrame,
    readings: DataFrame,
    output_dir: str,
    every: str | None = None,
    limits: AlarmLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Maintain one row per registered asset with its latest reading and last high-risk date.

    Readings are ordered by date, then arrival time, so late data never overwrites a more recent date.
    The output table is the only state: both values are maxima, so replaying a batch is idempotent.
    """
    board = _board_table(readings.sparkSession, output_dir)
    candidates = nan_to_null(filter_with_asset_and_date(readings)).select(
        "asset_id",
        "reading_id",
        "date",
        "efficiency",
        "temperature_c",
        "vibration_mm",
        risk_level(limits).alias("risk_level"),
        F.when(is_high_risk(limits), F.col("date")).alias("last_high_risk_date"),
        "received_at",
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            _get_latest_asset_state(batch).join(assets, "asset_id", "left_semi")
        ) as updates:
            board.merge(
                updates,
                ["asset_id"],
                lambda stored, new: _get_latest_asset_state(stored.unionByName(new)),
            )

    return start_foreach_batch(candidates, process_batch, output_dir, every)


def _get_latest_asset_state(df: DataFrame) -> DataFrame:
    reading = F.struct(
        "date",
        "received_at",
        "reading_id",
        "efficiency",
        "temperature_c",
        "vibration_mm",
        "risk_level",
    )
    return (
        df.groupBy("asset_id")
        .agg(
            F.max(reading).alias("newest"),
            F.max("last_high_risk_date").alias("last_high_risk_date"),
        )
        .select("asset_id", "newest.*", "last_high_risk_date")
        .select(*df.columns)
    )


def _board_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/board", serial_block("asset_id"))
