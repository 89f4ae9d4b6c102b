"""Read and write a directory of fleet tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.domain import SOLAR_ARRAY, SUBSTATION, WIND_TURBINE
from fleetwatt.errors import InvalidLocationError
from fleetwatt.functions.dates import timestamp_ntz_literal
from fleetwatt.sources import schemas
from fleetwatt.sources.csv_files import read_external_csv
from fleetwatt.sources.filesystem import Folder
from fleetwatt.sources.layouts import month_of_date
from fleetwatt.sources.schemas import Table, nan_to_null


@dataclass(frozen=True)
class Fleet:
    """Tables stored in ``folder`` as ``<name>.parquet`` or ``<name>.csv``, each a file or a directory.

    Raw inputs and the warehouse share this layout, so every query runs on either. Readings and logs
    can be filtered by date (``start`` to ``end``, inclusive) and by arrival time (``received_before``).
    """

    spark: SparkSession
    folder: str
    start: date | None = None
    end: date | None = None
    received_before: date | None = None

    @property
    def assets(self) -> DataFrame:
        return self.read(schemas.ASSETS)

    @property
    def readings(self) -> DataFrame:
        return self.read(schemas.READINGS)

    @property
    def logs(self) -> DataFrame:
        return self.read(schemas.LOGS)

    @property
    def filings(self) -> dict[str, DataFrame]:
        """Unit filings, keyed by asset type."""
        return {
            WIND_TURBINE: self.read(schemas.TURBINE_FILINGS),
            SOLAR_ARRAY: self.read(schemas.SOLAR_FILINGS),
            SUBSTATION: self.read(schemas.SUBSTATION_FILINGS),
        }

    def holds(self, table: Table) -> bool:
        return self._find(table) is not None

    def locate(self, table: Table) -> str:
        """Return the table's path, preferring Parquet when both formats exist."""
        if name := self._find(table):
            return f"{self.folder}/{name}"
        raise InvalidLocationError(
            f"{self.folder} holds neither {table.name}.parquet nor {table.name}.csv"
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. NaN is left in place to allow predicate pushdown."""
        df = self.read_with_partitions(table)
        return df.drop("month") if table.by_month and "month" not in table.types else df

    def read_with_partitions(self, table: Table) -> DataFrame:
        """Like ``read``, but keep the ``month`` partition column, if any, to allow partition pruning."""
        path = self.locate(table)
        if path.endswith(".csv"):
            df = table.conform(read_external_csv(self.spark, path, table.free_text))
        else:
            df = self.spark.read.schema(table.schema).parquet(path)
        if "month" in table.types:
            return df.select(table.columns)
        return self._limited(df) if "date" in table.types else df

    def validate(self, *tables: Table) -> None:
        """Raise if a table is missing a declared column, which ``read`` would fill with nulls for Parquet."""
        for table in tables:
            path, df = self.locate(table), self.read(table)
            if path.endswith(".parquet") and df.inputFiles():
                table.require_columns(self.spark.read.parquet(path).columns)

    def require_separate_from(self, output: "Fleet") -> None:
        """Raise if ``output`` resolves to this directory, since writing there would overwrite the inputs."""
        if Folder(self.spark, self.folder).uri == Folder(self.spark, output.folder).uri:
            raise InvalidLocationError(
                f"{output.folder} holds the inputs and cannot be written to"
            )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, cast to the declared schema with NaN as null, and read it back."""
        df = nan_to_null(table.conform(df))
        if table.by_month and "month" not in table.types:
            df = df.withColumn("month", month_of_date())
        writer = df.write.option("partitionOverwriteMode", "static").mode("overwrite")
        writer.parquet(
            f"{self.folder}/{table.name}.parquet",
            partitionBy="month" if table.by_month else None,
        )
        return self.read(table)

    def _limited(self, df: DataFrame) -> DataFrame:
        if self.start or self.end:
            start_date = self.start or date.min
            end_date = self.end or date.max
            df = df.filter(f"date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
            if "month" in df.columns:
                df = df.filter(
                    F.col("month").between(
                        start_date.isoformat()[:7], end_date.isoformat()[:7]
                    )
                )
        return (
            df.filter(
                F.col("received_at") < timestamp_ntz_literal(self.received_before)
            )
            if self.received_before
            else df
        )

    def _find(self, table: Table) -> str | None:
        names = (f"{table.name}.parquet", f"{table.name}.csv")
        return next(filter(Folder(self.spark, self.folder).contains, names), None)
