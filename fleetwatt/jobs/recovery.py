"""Recovery of orphaned readings and logs, which reports drop because their asset is not in the register."""

import string
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.functions.rules import first_matching_rule
from fleetwatt.jobs.build import write_metrics
from fleetwatt.jobs.progress import RunTracker
from fleetwatt.operators.joins import lookup_join
from fleetwatt.operators.register import upsert_filings, build_asset_register
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.operators.versions import latest_versions
from fleetwatt.session import run_concurrently
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import ASSETS, INPUT_TABLES, LOGS, READINGS, Table
from fleetwatt.sources.scratch import materialize, release
from fleetwatt.sources.stored import overwrite

UNMATCHED = "unmatched"


def recover_orphans(source: Fleet, warehouse: Fleet) -> DataFrame:
    """Rebuild ``warehouse`` from the latest version of each row, matching orphans to assets where possible.

    An orphan is matched to a newly filed asset (``filed``), by trimming and uppercasing its asset id (``respelled``),
    or, if that id is null, by parsing its reading id (``from_reading_id``). The rest are ``unmatched`` and written in
    full to ``quarantine``. Returns the ``orphans`` table, with each row's ``remedy`` and ``recovered_asset_id``.
    """
    source.require_separate_from(warehouse)
    source.validate(*INPUT_TABLES)
    register = materialize(
        upsert_filings(source.assets, build_asset_register(source.filings))
    )
    with RunTracker(source.spark, warehouse.folder, "warehouse").replacing():
        warehouse.write(ASSETS, register)
        tasks = (
            partial(
                _recover_feed_orphans, source.read(table), table, register, warehouse
            )
            for table in (READINGS, LOGS)
        )
        orphans = union_by_name(run_concurrently(source.spark, *tasks))
        write_metrics(warehouse, warehouse)
        return overwrite(orphans, f"{warehouse.folder}/orphans")


def _recover_feed_orphans(
    feed: DataFrame, table: Table, register: DataFrame, warehouse: Fleet
) -> DataFrame:
    asset_lookup = register.select(
        "asset_id", (F.col("action") == "inserted").alias("is_new")
    )
    latest = materialize(
        lookup_join(
            latest_versions(feed, table.id_column),
            asset_lookup,
            ["asset_id"],
            "left",
            keys_like=feed,
        )
    )
    was_registered = F.col("is_new").eqNullSafe(False)
    orphans = materialize(
        _resolve_asset_ids(latest.filter(~was_registered), table, register)
    )

    recovered = orphans.filter(F.col("remedy") != UNMATCHED).withColumn(
        "asset_id", F.col("recovered_asset_id")
    )
    warehouse.write(table, union_by_name([latest.filter(was_registered), recovered]))
    unmatched = orphans.filter(F.col("remedy") == UNMATCHED).select(
        *table.columns, F.col("remedy").alias("reason")
    )
    overwrite(unmatched, f"{warehouse.folder}/quarantine/{table.name}")
    release(latest)
    key_columns = [
        F.lit(table.name).alias("table_name"),
        F.col(table.id_column).alias("row_id"),
    ]
    return orphans.select(*key_columns, "asset_id", "remedy", "recovered_asset_id")


def _resolve_asset_ids(
    orphans: DataFrame, table: Table, register: DataFrame
) -> DataFrame:
    candidate_id = F.translate(
        F.trim("asset_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    if table is READINGS:
        candidate_id = F.coalesce(
            candidate_id, F.regexp_substr("reading_id", F.lit(r"\A[^-]*-[^-]*(?=-)"))
        )
    asset_lookup = register.select(
        F.col("asset_id").alias("guess"), F.col("asset_id").alias("guessed")
    )
    remedy_rules = {
        "filed": F.col("is_new"),
        UNMATCHED: F.col("guessed").isNull(),
        "respelled": F.col("asset_id").isNotNull(),
        "from_reading_id": F.lit(True),
    }
    recovered_id = F.when(F.col("is_new"), F.col("asset_id")).otherwise(
        F.col("guessed")
    )
    joined = lookup_join(
        orphans.withColumn("guess", candidate_id), asset_lookup, ["guess"], "left"
    )
    result_columns = {
        "remedy": first_matching_rule(remedy_rules),
        "recovered_asset_id": recovered_id,
    }
    return joined.withColumns(result_columns).select(*table.columns, *result_columns)
