"""Table definitions: column names, data types and required columns."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetwatt.errors import InvalidLocationError
from fleetwatt.functions.numeric import known

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table definition. ``required`` lists the columns that must be populated in a valid row.

    ``by_month`` means the table is partitioned by ``month``. ``free_text`` means its fields may contain
    line breaks.
    """

    name: str
    types: dict[str, DataType]
    required: tuple[str, ...]
    by_month: bool = False
    free_text: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def stored_schema(self) -> StructType:
        """The declared schema, plus the partition column if it is not already declared."""
        return (
            self.schema.add("month", TEXT)
            if self.by_month and "month" not in self.types
            else self.schema
        )

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise ``InvalidLocationError`` if any declared column is missing."""
        missing = self.types.keys() - set(actual_columns)
        if missing:
            raise InvalidLocationError(
                f"{self.name} lacks declared columns: {', '.join(sorted(missing))}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to their declared types. Other columns are dropped."""
        self.require_columns(df.columns)
        actual_types = {field.name: field.dataType for field in df.schema}
        return df.select(
            *(
                _cast_to_declared_type(name, actual_types[name], declared_type)
                for name, declared_type in self.types.items()
            )
        )


def _cast_to_declared_type(
    name: str, actual_type: DataType, declared_type: DataType
) -> Column | str:
    if actual_type == declared_type:
        return name
    if actual_type == TEXT and declared_type in (INT, BIGINT):
        # Tools that store nullable integer columns as floats write values such as "2021.0".
        return F.regexp_replace(name, r"\.0+$", "").cast(declared_type).alias(name)
    return F.col(name).cast(declared_type)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN, which the feeds use for missing values, with null in every double column."""
    return df.withColumns(
        {name: known(name) for name, data_type in df.dtypes if data_type == "double"}
    )


ASSETS = Table(
    "assets",
    {
        "asset_id": TEXT,
        "asset_type": TEXT,
        "region": TEXT,
        "capacity_kw": DOUBLE,
        "install_year": INT,
        "manufacturer": TEXT,
        "rated_wind_speed_ms": DOUBLE,
    },
    required=("asset_id", "asset_type", "region", "capacity_kw"),
)

READINGS = Table(
    "sensor_readings",
    {
        "reading_id": TEXT,
        "asset_id": TEXT,
        "date": DATE,
        "output_kw": DOUBLE,
        "efficiency": DOUBLE,
        "temperature_c": DOUBLE,
        "vibration_mm": DOUBLE,
        "uptime_hours": DOUBLE,
        "received_at": TIMESTAMP,
    },
    required=("reading_id", "asset_id", "date"),
    by_month=True,
)

LOGS = Table(
    "maintenance_logs",
    {
        "log_id": TEXT,
        "asset_id": TEXT,
        "date": DATE,
        "maintenance_type": TEXT,
        "duration_hours": DOUBLE,
        "cost_cad": DOUBLE,
        "technician": TEXT,
        "resolved": BOOLEAN,
        "notes": TEXT,
        "received_at": TIMESTAMP,
    },
    required=("log_id", "asset_id", "date"),
    free_text=True,
)

METRICS = Table(
    "efficiency_metrics",
    {
        "asset_id": TEXT,
        "month": TEXT,
        "avg_efficiency": DOUBLE,
        "total_output_kwh": DOUBLE,
        "avg_uptime": DOUBLE,
        "peak_output_kw": DOUBLE,
        "maintenance_events": BIGINT,
        "total_maintenance_cost": DOUBLE,
        "maintenance_hours": DOUBLE,
        "asset_type": TEXT,
        "region": TEXT,
        "capacity_kw": DOUBLE,
        "availability_pct": DOUBLE,
        "capacity_factor_pct": DOUBLE,
    },
    required=("asset_id", "month"),
    by_month=True,
)

INPUT_TABLES = (ASSETS, READINGS, LOGS)
WAREHOUSE_TABLES = (*INPUT_TABLES, METRICS)

_FILING = {
    "unit_no": BIGINT,
    "region": TEXT,
    "capacity_kw": DOUBLE,
    "install_year": INT,
    "manufacturer": TEXT,
    "received_at": TIMESTAMP,
}
_FILING_REQUIRED = ("unit_no", "region", "capacity_kw")

TURBINE_FILINGS = Table(
    "turbine_register", {**_FILING, "rated_wind_speed_ms": DOUBLE}, _FILING_REQUIRED
)
SOLAR_FILINGS = Table("solar_register", _FILING, _FILING_REQUIRED)
SUBSTATION_FILINGS = Table("substation_register", _FILING, _FILING_REQUIRED)

_LINE = {"line_id": BIGINT, "file_name": TEXT, "line": TEXT}

READING_LINES = Table("reading_lines", _LINE, required=("line_id", "file_name"))
LOG_LINES = Table("log_lines", _LINE, required=("line_id", "file_name"))

RAW_TABLES = (
    *INPUT_TABLES,
    TURBINE_FILINGS,
    SOLAR_FILINGS,
    SUBSTATION_FILINGS,
    READING_LINES,
    LOG_LINES,
)
