"""CSV in and out. The damaged lines and odd texts here are made up for the tests."""

import csv
import itertools
import random

import pytest
from pyspark.errors import DateTimeException

from fleetwatt import Fleet
from fleetwatt.jobs.loading import export_logs, load_csv_files, load_csv_lines
from fleetwatt.operators.csv_lines import parse_lines
from fleetwatt.operators.screening import validate_readings
from fleetwatt.operators.versions import latest_versions
from fleetwatt.session import using_settings
from fleetwatt.sources.csv_files import (
    RECORDS_PER_FILE,
    read_export,
    read_lines,
    write_csv,
)
from fleetwatt.sources.schemas import ASSETS, LOG_LINES, LOGS, READING_LINES, READINGS
from tests.support import (
    NAN,
    assert_same_rows,
    asset,
    read_csv_records,
    read_csv_text,
    day,
    make_dataframe,
    log,
    collect_tuples,
)

SPECIAL_TOKENS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "'",
    "é",
    "🔑",
    "﻿",
    " ",
    "\x00",
    "NaN",
    "x",
]


def make_lines_df(spark, texts):
    return make_dataframe(
        spark,
        READING_LINES,
        [{"line_id": n, "file_name": "f.csv", "line": t} for n, t in enumerate(texts)],
    )


def test_line_status_reports_first_validation_error(spark):
    expected_statuses = {
        "r,a,2024-02-29,1,.5,-3.,1E3,+2e-1": "ok",
        '"r","a","2024-02-29","","NaN","1","1","1","2024-02"': "ok",
        "r,a,2024-02-29,1,1,1,1": "bad_shape",
        "r,a,2024-02-29,1,1,1,1,1,2024-02,x": "bad_shape",
        'r,"a,2024-02-29,1,1,1,1,1': "bad_shape",
        'r,a"b,2024-02-29,1,1,1,1,1': "bad_shape",
        'r,"a"b,2024-02-29,1,1,1,1,1': "bad_shape",
        'r,"",nonsense,x,1,1,1,1': "missing_required",
        "r,a,2023-02-29,x,1,1,1,1": "bad_date",
        "r,a,0000-01-01,1,1,1,1,1": "bad_date",
        'r,a,"2023-01-01\n",1,1,1,1,1': "bad_date",
        'r,a,2023-01-01,"1,5",1,1,1,1': "bad_number",
        "r,a,2023-01-01,1, 1,1,1,1": "bad_number",
        "r,a,2023-01-01,1,1,1f,1,1": "bad_number",
        "r,a,2023-01-01,1,1,1,1e999,1": "bad_number",
    }
    skipped_lines = [None, "", "reading_id,asset_id", '"reading_id","broken']
    assert (
        dict(
            collect_tuples(
                parse_lines(
                    make_lines_df(spark, [*expected_statuses, *skipped_lines]), READINGS
                ),
                "line",
                "status",
            )
        )
        == expected_statuses
    )


def test_long_quoted_field_is_not_truncated(spark):
    note = 'said "so", twice \\' * 20_000
    line = 'M,a,2023-01-01,,,,,TRUE,"' + note.replace('"', '""') + '"'
    lines = make_dataframe(
        spark, LOG_LINES, [{"line_id": 1, "file_name": "f.csv", "line": line}]
    )
    assert collect_tuples(parse_lines(lines, LOGS), "resolved", "notes") == [
        (True, note)
    ]


def test_load_preserves_raw_rejected_lines_and_overwrites_previous_output(
    spark, tmp_path
):
    lines = make_lines_df(spark, ["r,a,2023-01-01,1,1,1,1,1", "junk"])
    for _ in range(2):
        load_csv_lines(lines, READINGS, str(tmp_path))
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (1, "f.csv", "junk", "bad_shape")
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/accepted"), "line_id", "date"
    ) == [(0, day("2023-01-01"))]


def test_large_export_is_split_into_ordered_files_for_parallel_reads(spark, tmp_path):
    n_rows = 2 * RECORDS_PER_FILE + 1
    df = spark.range(n_rows, numPartitions=1).selectExpr("id", "'two\\nlines' AS notes")
    write_csv(df, str(tmp_path))
    partition_ids = read_export(spark, str(tmp_path), df.schema).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in collect_tuples(partition_ids.groupBy("task").count())
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) <= RECORDS_PER_FILE + 1
    assert [int(record["id"]) for record in read_csv_records(tmp_path)] == list(
        range(n_rows)
    )


def test_repeated_round_trips_preserve_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    texts = SPECIAL_TOKENS + [
        "".join(pair) for pair in itertools.product(SPECIAL_TOKENS, repeat=2)
    ]
    texts += [
        "".join(rng.choices(SPECIAL_TOKENS, k=length))
        for length in [3, 5, 9] * 200 + [50_000]
    ]
    logs = make_dataframe(
        spark,
        LOGS,
        [log(text, str(n), "2023-01-01", notes=text) for n, text in enumerate(texts)],
    )
    first_export_df = export_logs(logs, f"{tmp_path}/once")
    second_export_df = export_logs(first_export_df, f"{tmp_path}/twice")

    expected = [(text, str(n), text) for n, text in enumerate(texts)]
    assert_same_rows(first_export_df.select("log_id", "asset_id", "notes"), expected)
    assert_same_rows(second_export_df, first_export_df)
    assert_same_rows(
        [
            (r["log_id"], r["asset_id"], r["notes"])
            for r in read_csv_records(tmp_path / "once")
        ],
        expected,
    )


def test_round_trip_preserves_numeric_values(spark, tmp_path):
    costs = [
        0.0,
        -0.01,
        1e-9,
        1 / 3,
        1e7,
        23822700.5,
        1e7 / 3 * 10,
        123456789012345.67,
        1e300,
    ]
    logs = make_dataframe(
        spark, LOGS, [log("M", "a", None, cost_cad=cost) for cost in costs]
    )
    assert sorted(
        row.cost_cad for row in export_logs(logs, str(tmp_path)).collect()
    ) == sorted(costs)


def test_export_writes_values_in_human_readable_format(spark, tmp_path):
    row = log(
        "M",
        "a",
        "2023-03-04",
        duration_hours=NAN,
        cost_cad=23822700.5,
        resolved=False,
        notes='a "b", c',
    )
    export_logs(make_dataframe(spark, LOGS, [{**row, "technician": ""}]), str(tmp_path))
    assert read_csv_text(tmp_path) == (
        "log_id,asset_id,date,maintenance_type,duration_hours,cost_cad,technician,resolved,notes,month\n"
        'M,a,2023-03-04,,,23822700.5,,False,"a ""b"", c",2023-03\n'
    )


def test_sort_order_is_preserved_across_files(spark, tmp_path):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_csv(spark.range(500).orderBy("id", ascending=False), str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert [int(record["id"]) for record in read_csv_records(tmp_path)] == list(
        range(499, -1, -1)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_plain_csv_export_can_be_read_as_input_table(spark, tmp_path, line_end):
    with open(tmp_path / f"{LOGS.name}.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow([*LOGS.columns[:-1], "month"])
        writer.writerow(
            [
                "M1",
                "a",
                "2023-01-06",
                "Corrective",
                "9.5",
                "20",
                "crew",
                "True",
                'x — "y"',
                "2023-01",
            ]
        )
        writer.writerow(
            ["M2", "a", "2023-02-07", "", "", "", "", "0", "two\nlines", "2023-02"]
        )
    logs = Fleet(spark, str(tmp_path)).logs
    assert logs.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LOGS.schema
    ]
    assert logs.filter("received_at IS NULL").isEmpty()
    assert collect_tuples(logs.drop("received_at")) == [
        (
            "M1",
            "a",
            day("2023-01-06"),
            "Corrective",
            9.5,
            20.0,
            "crew",
            True,
            'x — "y"',
        ),
        ("M2", "a", day("2023-02-07"), None, None, None, None, False, "two\nlines"),
    ]


def test_integer_columns_accept_zero_fractional_part(spark, tmp_path):
    (tmp_path / f"{ASSETS.name}.csv").write_text(
        ",".join(ASSETS.columns) + "\na,t,r,500,2020.0,,\nb,t,r,500,2020,,\n"
    )
    assert (
        collect_tuples(
            Fleet(spark, str(tmp_path)).assets, "capacity_kw", "install_year"
        )
        == [(500.0, 2020)] * 2
    )


def test_invalid_date_in_input_table_raises_on_read(spark, tmp_path):
    (tmp_path / f"{READINGS.name}.csv").write_text(
        ",".join(READINGS.columns[:-1]) + "\nr,a,soon,1,1,1,1,1\n"
    )
    with pytest.raises(DateTimeException):
        Fleet(spark, str(tmp_path)).readings.collect()


def test_large_readings_file_is_split_into_multiple_partitions(spark, tmp_path):
    path = tmp_path / f"{READINGS.name}.csv"
    path.write_text(
        "\n".join(
            [
                ",".join(READINGS.columns[:-1]),
                *(f"r{n},a,2023-01-01,1,,,," for n in range(5000)),
            ]
        )
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        for df, n_rows in (
            (Fleet(spark, str(tmp_path)).readings, 5000),
            (read_lines(spark, [str(path)]), 5001),
        ):
            assert df.rdd.getNumPartitions() > 4
            assert df.count() == n_rows


def test_load_deduplicates_by_id_and_quarantines_malformed_and_conflicting_lines(
    spark, tmp_path
):
    (tmp_path / "sent").mkdir()
    (tmp_path / "sent/a.csv").write_text(
        'reading_id,x\r\n"open\r\nsame,a,2023-01-01,1,,,,\r\nodds,a,2023-01-01,1,,,,'
    )
    (tmp_path / "b.csv").write_text(
        '"same",a,2023-01-01,1.0,NaN,,,,2023-01\nodds,a,2023-01-01,2,,,,\n'
    )
    target = Fleet(spark, f"{tmp_path}/output")
    for _ in range(2):
        load_results = load_csv_files(
            target, {READINGS.name: [f"{tmp_path}/sent", f"{tmp_path}/b.csv"]}
        )
    loaded_df, quarantine_df = load_results[READINGS.name]
    assert collect_tuples(loaded_df, "reading_id", "output_kw", "n_lines") == [
        ("same", 1.0, 2)
    ]
    assert collect_tuples(
        target.readings.filter("received_at IS NOT NULL"), "reading_id"
    ) == [("same",)]
    assert_same_rows(
        quarantine_df.selectExpr("right(file_name, 5)", "left(line, 5)", "status"),
        [
            ("a.csv", '"open', "bad_shape"),
            ("a.csv", "odds,", "conflict"),
            ("b.csv", "odds,", "conflict"),
        ],
    )


@pytest.mark.parametrize("outputs", ["12", "21"])
def test_version_tie_break_is_independent_of_line_order(spark, tmp_path, outputs):
    lines = [
        ",".join(READINGS.columns[:-1]),
        *(f"r,a,2023-01-01,{output_kw},,,," for output_kw in outputs),
    ]
    (tmp_path / f"{READINGS.name}.csv").write_text("\n".join(lines))
    readings = Fleet(spark, str(tmp_path)).readings
    assert collect_tuples(latest_versions(readings, "reading_id"), "output_kw") == [
        (2.0,)
    ]
    validated_df = validate_readings(
        make_dataframe(spark, ASSETS, [asset("a")]), readings
    )
    assert_same_rows(
        validated_df.select("output_kw", "reason"), [(1.0, "superseded"), (2.0, None)]
    )
