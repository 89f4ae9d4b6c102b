"""Run the fleet's jobs and queries from a shell or a scheduler."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatt.domain import FLAG_THRESHOLD
from fleetwatt.errors import InvalidQueryError, InvalidLocationError
from fleetwatt.jobs import catalog
from fleetwatt.jobs.build import build_warehouse, open_warehouse
from fleetwatt.jobs.dashboard import publish_dashboard
from fleetwatt.jobs.incremental import IncrementalMetrics
from fleetwatt.jobs.loading import load_csv_files, load_csv_lines, quarantine_readings
from fleetwatt.jobs.recovery import recover_orphans
from fleetwatt.jobs.refresh import scheduled_refresh
from fleetwatt.jobs.register import merge_register, write_register_history
from fleetwatt.jobs.reports import run_reports
from fleetwatt.operators.register import build_asset_register
from fleetwatt.operators.reshape import row_counts
from fleetwatt.plans.index import named_queries
from fleetwatt.plans.requests import answer, get_query_parameters
from fleetwatt.session import build_session
from fleetwatt.sources.csv_files import read_export, write_csv
from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import (
    INPUT_TABLES,
    LOG_LINES,
    LOGS,
    METRICS,
    RAW_TABLES,
    READING_LINES,
    READINGS,
    Table,
)
from fleetwatt.sources.stored import overwrite
from fleetwatt.streaming.catalog import STREAMS
from fleetwatt.streaming.feeds import read_parquet_stream

MAX_DISPLAY_ROWS = 50

# Maps each kind of manually submitted file to its raw line table and its typed target table.
LINE_TABLES_BY_KIND = {"readings": (READING_LINES, READINGS), "logs": (LOG_LINES, LOGS)}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            parameter_help = (
                f" Takes {', '.join(get_query_parameters(name))}."
                if get_query_parameters(name)
                else ""
            )
            print(f"{name:<30}{query.__doc__}{parameter_help}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetwatt").setLevel(logging.INFO)
    try:
        args.run(build_session(f"fleetwatt {args.command}"), args)
    except (InvalidQueryError, InvalidLocationError) as error:
        raise SystemExit(f"fleetwatt {args.command}: {error}") from error


def _build(spark: SparkSession, args: Namespace) -> None:
    """Write the inputs and their monthly metrics as tables and as CSV."""
    _show_summary(build_warehouse(spark, args.inputs, args.warehouse))
    if args.database:
        catalog.register_database(Fleet(spark, args.warehouse), args.database)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print KPIs and flagged assets from a built warehouse, and export the five reports."""
    run_reports(spark, args.warehouse, args.reports, args.threshold).show(vertical=True)
    notice_path = f"{args.reports}/flag_notice"
    # The notice is sorted across and within files, so file name and line position restore its order.
    lines = spark.read.text(notice_path).select(
        "value", "_metadata.*", F.monotonically_increasing_id().alias("place")
    )
    _show_preview(
        lines.orderBy("file_name", "file_block_start", "place").select(
            F.col("value").alias("flagged")
        ),
        notice_path,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Validate raw feeds, rebuild the warehouse from the latest record versions and export the reports."""
    _show_summary(scheduled_refresh(spark, args.inputs, args.warehouse, args.run_id))


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the datasets for the dashboard panels."""
    _show_summary(
        row_counts(
            publish_dashboard(Fleet(spark, args.inputs), args.output, args.threshold),
            "panel",
        )
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files or folders of readings or logs as a typed table, and quarantine invalid and conflicting lines."""
    _, table = LINE_TABLES_BY_KIND[args.kind]
    loaded_df, quarantine_df = load_csv_files(
        Fleet(spark, args.output), {table.name: args.files}
    )[table.name]
    status_df = quarantine_df.select("status").union(loaded_df.select(F.lit("loaded")))
    _show_summary(status_df.groupBy("status").count())


def _load_lines(spark: SparkSession, args: Namespace) -> None:
    """Load manually submitted readings or logs from a table of raw lines, and quarantine unparseable lines."""
    line_table, table = LINE_TABLES_BY_KIND[args.kind]
    _show_summary(
        load_csv_lines(Fleet(spark, args.inputs).read(line_table), table, args.output)
        .groupBy("status")
        .count()
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Write the readings that meet every declared constraint, and quarantine the rest."""
    rejected_df = quarantine_readings(
        Fleet(spark, args.inputs), Fleet(spark, args.output)
    )
    _show_summary(rejected_df.groupBy("reason").count())


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Build a warehouse, recovering orphan rows whose asset id is missing, malformed or newly registered."""
    orphans_df = recover_orphans(
        Fleet(spark, args.inputs), Fleet(spark, args.warehouse)
    )
    _show_summary(orphans_df.groupBy("table_name", "remedy").count())


def _register(spark: SparkSession, args: Namespace) -> None:
    """Merge unit filings into the stored asset register, and write the history of each unit."""
    fleet = Fleet(spark, args.inputs)
    filings = build_asset_register(fleet.filings)
    write_register_history(filings, args.output)
    _show_summary(
        merge_register(fleet.assets, filings, args.output).groupBy("action").count()
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert one batch of readings and logs into the current tables, and update their monthly metrics."""
    batch = Fleet(spark, args.delivery)
    incremental = IncrementalMetrics(spark, args.output)
    batch.validate(*INPUT_TABLES)
    incremental.apply(batch.assets, batch.readings, batch.logs)
    _show_summary(row_counts({METRICS.name: incremental.metrics.read()}, "table_name"))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in the input tables' folders."""
    fleet = Fleet(spark, args.inputs)

    def read_stream(table: Table) -> DataFrame:
        return read_parquet_stream(
            spark, fleet.locate(table), table, args.files_per_batch
        )

    STREAMS[args.job].start(
        fleet, read_stream, args.output, args.every
    ).awaitTermination()
    _show_preview(STREAMS[args.job].read(spark, args.output), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables and views of a built warehouse."""
    warehouse = open_warehouse(spark, args.warehouse)
    catalog.register_tables(warehouse)
    catalog.register_views(spark)
    _output_result(catalog.run_sql(spark, args.statement, args.param), "result", args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    fleet = Fleet(spark, args.inputs)
    fleet.validate(*filter(fleet.holds, RAW_TABLES))
    parameters = dict(setting.partition("=")[::2] for setting in args.set)
    _output_result(answer(spark, args.name, parameters, args.inputs), args.name, args)


def _output_result(df: DataFrame, name: str, args: Namespace) -> None:
    if args.csv:
        write_csv(df, location := f"{args.csv}/{name}.csv")
        print(
            f"{read_export(df.sparkSession, location).count()} rows are in {location}"
        )
    elif args.parquet:
        stored_df = overwrite(df, location := f"{args.parquet}/{name}.parquet")
        print(f"{stored_df.count()} rows are in {location}")
    else:
        _show_preview(df, None)


def _show_preview(df: DataFrame, location: str | None) -> None:
    """Print the first rows of a result of any size, followed by its row count and output location."""
    df.limit(MAX_DISPLAY_ROWS).show(MAX_DISPLAY_ROWS, truncate=False)
    n_rows = df.count()
    output_hint = (
        f"All are in {location}"
        if location
        else "Give --csv or --parquet to keep them all"
    )
    print(f"{min(n_rows, MAX_DISPLAY_ROWS)} of {n_rows} rows are shown. {output_hint}")


def _show_summary(df: DataFrame) -> None:
    """Print a summary in full. Intended for results with one row per table, month or status."""
    df.show(2**31 - 2, truncate=False)


def _parse_sql_parameter(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetwatt", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, /, *arguments: str, **choices: Sequence[str]
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(
                argument, choices=choices.get(argument), metavar=argument
            )
        return command

    build = add_command("build", _build, "inputs", "warehouse")
    report = add_command("report", _report, "warehouse", "reports")
    refresh = add_command("refresh", _refresh, "inputs", "warehouse")
    dashboard = add_command("dashboard", _dashboard, "inputs", "output")
    load = add_command("load", _load, "kind", kind=list(LINE_TABLES_BY_KIND))
    add_command(
        "load-lines",
        _load_lines,
        "kind",
        "inputs",
        "output",
        kind=list(LINE_TABLES_BY_KIND),
    )
    add_command("recover", _recover, "inputs", "warehouse")
    add_command("screen", _screen, "inputs", "output")
    add_command("register", _register, "inputs", "output")
    add_command("merge", _merge, "delivery", "output")
    stream = add_command(
        "stream", _stream, "job", "inputs", "output", job=sorted(STREAMS)
    )
    sql = add_command("sql", _sql, "warehouse", "statement")
    query = add_command("query", _query, "name", "inputs", name=sorted(named_queries()))

    build.add_argument(
        "--database", help="also declare the tables and views in this catalog database"
    )
    load.add_argument("files", nargs="+")
    load.add_argument("output")
    query.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a parameter of the query",
    )
    refresh.add_argument(
        "--run-id",
        required=True,
        help="give the same one again to resume a stopped run",
    )
    stream.add_argument(
        "--every",
        help='time between batches, such as "1 minute"; without it, catch up and stop',
    )
    stream.add_argument("--files-per-batch", type=int)
    sql.add_argument(
        "--param",
        type=_parse_sql_parameter,
        action="append",
        default=[],
        help="the value of the next ? marker",
    )
    for command in (report, dashboard):
        command.add_argument(
            "--threshold",
            type=float,
            default=FLAG_THRESHOLD,
            help="flag efficiencies under this",
        )
    for command in (sql, query):
        output_group = command.add_mutually_exclusive_group()
        output_group.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the whole result into this folder as CSV",
        )
        output_group.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="write the whole result into this folder as Parquet",
        )
    return parser
