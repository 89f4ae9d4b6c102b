"""Jobs that maintain the asset register and its history from unit filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatt.operators.register import upsert_filings, is_complete, register_history
from fleetwatt.sources.stored import StoredTable, overwrite


def merge_register(assets: DataFrame, filings: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the filings into the register in ``output_dir``, initializing it from ``assets`` if it does not exist.

    Incomplete filings are written to ``quarantine``. Returns the stored register, with the ``action`` that this
    merge took on each asset.
    """
    register = StoredTable(assets.sparkSession, f"{output_dir}/register")
    if not register.exists():
        register.replace(assets)
    incomplete = filings.filter(~is_complete()).withColumn(
        "reason", F.lit("missing_required")
    )
    overwrite(incomplete, f"{output_dir}/quarantine")
    register.replace(upsert_filings(register.read(), filings))
    return register.read()


def write_register_history(filings: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``register_history`` in ``output_dir`` with each unit's effective-dated versions, and return it."""
    return overwrite(register_history(filings), f"{output_dir}/register_history")
