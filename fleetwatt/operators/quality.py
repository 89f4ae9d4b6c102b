"""Data quality checks for the declared constraints, which Parquet does not enforce.

The first four functions audit the fleet tables. They are built from generic checks that work on any DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.domain import ASSET_TYPES, MAINTENANCE_TYPES, WIND_TURBINE
from fleetwatt.functions.numeric import known
from fleetwatt.functions.rules import is_efficiency_out_of_range
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.reshape import union_by_name, union_with_source
from fleetwatt.operators.rollup import ASSET_DAY
from fleetwatt.sources.schemas import ASSETS, LOGS, READINGS, nan_to_null


def duplicate_keys(
    assets: DataFrame, readings: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return the primary and unique key values that appear in more than one row."""
    duplicates = {
        "assets.asset_id": find_duplicate_keys(assets, ["asset_id"]).toDF(
            "key_value", "n_rows"
        ),
        "sensor_readings.reading_id": find_duplicate_keys(
            readings, ["reading_id"]
        ).toDF("key_value", "n_rows"),
        "maintenance_logs.log_id": find_duplicate_keys(logs, ["log_id"]).toDF(
            "key_value", "n_rows"
        ),
        "sensor_readings.asset_day": find_duplicate_keys(readings, ASSET_DAY).toDF(
            "key_value", "key_date", "n_rows"
        ),
    }
    return union_with_source(duplicates, "rule").select(
        "rule", "key_value", "key_date", "n_rows"
    )


def missing_required(
    assets: DataFrame, readings: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count the null or NaN values in each required column."""
    null_counts = {
        table.name: count_by_rule(
            nan_to_null(df), {name: F.col(name).isNull() for name in table.required}
        )
        for table, df in ((ASSETS, assets), (READINGS, readings), (LOGS, logs))
    }
    return union_with_source(null_counts, "table_name").toDF(
        "table_name", "column_name", "n_null"
    )


def orphan_rows(assets: DataFrame, readings: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the readings and logs that reference an asset missing from the register."""
    asset_references = {
        table.name: df.select(
            F.col(table.id_column).alias("row_id"), *ASSET_DAY, "received_at"
        )
        for table, df in ((READINGS, readings), (LOGS, logs))
    }
    return unregistered(union_with_source(asset_references, "table_name"), assets)


def domain_violations(
    assets: DataFrame, readings: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count the rows that violate each documented rule. Missing values are not violations."""
    has_wind_speed = known("rated_wind_speed_ms").isNotNull()
    asset_rules = {
        "asset_type": ~F.col("asset_type").isin(*ASSET_TYPES),
        "wind_speed_non_turbine": has_wind_speed
        & (F.col("asset_type") != WIND_TURBINE),
    }
    return union_by_name(
        [
            count_by_rule(assets, asset_rules),
            count_by_rule(
                logs,
                {
                    "maintenance_type": ~F.col("maintenance_type").isin(
                        *MAINTENANCE_TYPES
                    )
                },
            ),
            count_by_rule(readings, {"efficiency_range": is_efficiency_out_of_range()}),
        ]
    )


def find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each duplicated combination of ``keys`` with its count, ``n_rows``. Keys containing a null are skipped."""
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def unregistered(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``asset_id`` that is not in the register."""
    with_asset_id = df.filter(F.col("asset_id").isNotNull())
    return lookup_join(
        with_asset_id, assets.select("asset_id"), ["asset_id"], "left_anti"
    ).select(*df.columns)


def count_by_rule(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each ``rule`` in a single pass. Rules with no matches get an ``n_rows`` of 0."""
    counts = df.agg(
        *(F.count_if(condition).alias(name) for name, condition in rules.items())
    )
    return counts.unpivot([], list(rules), "rule", "n_rows")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, data type and count of non-missing values."""
    type_map = F.create_map(
        *(F.lit(item) for name_and_type in df.dtypes for item in name_and_type)
    )
    non_null_counts = count_by_rule(
        nan_to_null(df), {name: F.col(name).isNotNull() for name in df.columns}
    )
    return non_null_counts.select("rule", type_map[F.col("rule")], "n_rows").toDF(
        "column_name", "data_type", "n_values"
    )
