"""Test that merge jobs are order-independent, idempotent and safe to retry after a failure."""

import pytest

from fleetwatt import Fleet
from fleetwatt.jobs.incremental import IncrementalMetrics
from fleetwatt.jobs.loading import ReadingsByMonth
from fleetwatt.jobs.merging import CurrentJobs, CurrentReadings, deliveries
from fleetwatt.jobs.register import merge_register
from fleetwatt.operators.register import build_asset_register
from fleetwatt.plans.index import duckdb_sql
from fleetwatt.sources.filesystem import Journal
from fleetwatt.sources.schemas import ASSETS, LOGS, READINGS
from fleetwatt.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    asset,
    day,
    make_dataframe,
    log,
    reading,
    collect_tuples,
    run_duckdb,
    stopping,
)


@pytest.mark.parametrize(
    ("kind", "table", "query"),
    [
        (CurrentReadings, READINGS, "readings_upsert"),
        (CurrentJobs, LOGS, "logs_upsert"),
    ],
)
def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, untidy_dir, tmp_path, kind, table, query
):
    first_batch, *later_batches = deliveries(
        Fleet(spark, untidy_dir).read(table), day("2024-03-15")
    )
    target = kind(spark, str(tmp_path))
    for batch in reversed(later_batches):
        target.apply(batch)
    with stopping(Journal, "append"):
        target.apply(first_batch)
    target.apply(first_batch)
    target.apply(later_batches[0])
    assert_same_rows(target.read(), run_duckdb(untidy_dir, duckdb_sql(query))[1])


def test_upsert_rewrites_only_affected_week_partitions(spark, tmp_path):
    target = CurrentReadings(spark, str(tmp_path))
    target.apply(
        make_dataframe(
            spark,
            READINGS,
            [reading("WTG-001", "2023-01-05"), reading("WTG-001", "2023-02-05")],
        )
    )
    files_before = set(target.read().inputFiles())
    target.apply(
        make_dataframe(
            spark,
            READINGS,
            [reading("WTG-001", "2023-02-05", "2023-03-01", output_kw=1.0)],
        )
    )
    assert len(files_before & set(target.read().inputFiles())) == 1
    assert_same_rows(target.read().select("output_kw"), [(None,), (1.0,)])


def test_upsert_deduplicates_null_malformed_and_valid_ids_and_ignores_empty_batches(
    spark, tmp_path
):
    def make_duplicate_readings(
        received_at: str, output_kw: float | None
    ) -> list[dict]:
        return [
            reading(None, None, received_at, reading_id=reading_id, output_kw=output_kw)
            for reading_id in ids
        ] * 2

    ids = [None, "", "x", "WTG-001-20230231", "WTG-001-20230105"]
    target = CurrentReadings(spark, str(tmp_path))
    for rows in (
        [],
        make_duplicate_readings("2024-01-01", 1.0),
        make_duplicate_readings("2024-03-01", None)
        + make_duplicate_readings("2024-02-01", 2.0),
        [],
    ):
        target.apply(make_dataframe(spark, READINGS, rows))
    assert_same_rows(
        target.read().select("reading_id", "output_kw"),
        [(reading_id, None) for reading_id in ids],
    )


def test_merge_interrupted_between_writes_does_not_affect_next_merge(spark, tmp_path):
    target = CurrentReadings(spark, str(tmp_path))
    initial_rows = [reading("WTG-001", "2023-01-05"), reading("WTG-002", "2023-01-05")]
    target.apply(make_dataframe(spark, READINGS, initial_rows))
    with stopping(StoredTable, "_write", on_call=2):
        target.apply(
            make_dataframe(
                spark, READINGS, [reading("WTG-001", "2023-01-05", "2023-03-01")]
            )
        )
    assert_same_rows(target.read(), make_dataframe(spark, READINGS, initial_rows))
    other_week_rows = [reading("WTG-001", "2023-02-05")]
    target.apply(make_dataframe(spark, READINGS, other_week_rows))
    assert_same_rows(
        target.read(), make_dataframe(spark, READINGS, initial_rows + other_week_rows)
    )


def test_reload_overwrites_only_affected_month_partitions(spark, tmp_path):
    initial_rows = [
        reading("a", "2023-01-05"),
        reading("a", "2023-02-05"),
        reading("a", None),
    ]
    source_df = make_dataframe(
        spark,
        READINGS,
        [
            *initial_rows,
            reading("b", "2023-02-06", "2024-01-01"),
            reading("b", None, "2024-01-02"),
        ],
    )
    target = ReadingsByMonth(spark, str(tmp_path))
    target.load(make_dataframe(spark, READINGS, initial_rows))
    january_files = set((tmp_path / "readings_by_month/month=2023-01").iterdir())
    for _ in range(2):
        assert target.reload(source_df, since=day("2024-01-01")) == [
            "2023-02",
            "undated",
        ]
    assert target.reload(source_df, since=day("2025-01-01")) == []
    assert_same_rows(target.read().drop("month"), source_df)
    assert (
        set((tmp_path / "readings_by_month/month=2023-01").iterdir()) == january_files
    )


def test_merge_register_is_idempotent(spark, untidy_dir, tmp_path):
    fleet = Fleet(spark, untidy_dir)
    filings = build_asset_register(fleet.filings)
    first_result = collect_tuples(merge_register(fleet.assets, filings, str(tmp_path)))
    assert {row[-1] for row in first_result} == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        merge_register(fleet.assets, filings, str(tmp_path)),
        [(*row[:-1], "unchanged") for row in first_result],
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine.drop("reason"),
        filings.filter("region IS NULL OR capacity_kw IS NULL"),
    )


class TestIncrementalMetrics:
    HISTORY = (
        [
            reading("a", "2023-01-05", reading_id="steady", output_kw=1.0),
            reading("a", "2023-02-05", reading_id="moves", output_kw=2.0),
            reading("a", "2023-03-05", reading_id="loses its date", output_kw=4.0),
            reading("b", "2023-03-05", reading_id="bystander", output_kw=8.0),
            reading("a", "2023-05-05", reading_id="billed", output_kw=16.0),
        ],
        [log("job", "a", "2023-05-09", cost_cad=100.0)],
    )
    CORRECTIONS = (
        [
            reading("b", "2023-04-05", "2024-01-01", reading_id="moves", output_kw=3.0),
            reading(
                "a", None, "2024-01-01", reading_id="loses its date", output_kw=4.0
            ),
        ],
        [log("job", "b", "2023-04-09", "2024-01-01", cost_cad=150.0)],
    )
    CORRECTED = [
        ("a", "2023-01", 1.0, 0.0),
        ("b", "2023-03", 8.0, 0.0),
        ("b", "2023-04", 3.0, 150.0),
        ("a", "2023-05", 16.0, 0.0),
    ]

    @pytest.fixture
    def stored(self, spark, tmp_path):
        job = IncrementalMetrics(spark, str(tmp_path))
        self.apply(job, *self.HISTORY)
        return job

    @staticmethod
    def apply(job, readings, logs, register=None):
        assets = make_dataframe(job.spark, ASSETS, register or [asset("a"), asset("b")])
        job.apply(
            assets,
            make_dataframe(job.spark, READINGS, readings),
            make_dataframe(job.spark, LOGS, logs),
        )
        return job.metrics.read().select(
            "asset_id", "month", "total_output_kwh", "total_maintenance_cost"
        )

    def test_corrections_move_rows_without_rewriting_unaffected_partitions(
        self, stored
    ):
        january_files = stored.metrics.read({"2023-01"}).inputFiles()
        for _ in range(2):
            assert_same_rows(self.apply(stored, *self.CORRECTIONS), self.CORRECTED)
        assert stored.metrics.read({"2023-01"}).inputFiles() == january_files

    def test_register_change_propagates_to_all_asset_months(self, stored):
        self.apply(stored, [], [], register=[asset("a", region="South")])
        assert (
            collect_tuples(stored.metrics.read(), "asset_id", "region")
            == [("a", "South")] * 4
        )
        assert self.apply(stored, [], []).count() == 5

    def test_metrics_ignore_empty_batches_and_duplicate_null_key_or_stale_rows(
        self, stored
    ):
        rows_before = collect_tuples(stored.metrics.read())
        ignored_readings = [
            reading(None, "2023-01-05", reading_id=None, output_kw=32.0),
            reading("a", None, reading_id="", output_kw=32.0),
            reading(
                "b", "2023-06-05", "2023-01-01", reading_id="steady", output_kw=32.0
            ),
        ]
        for readings, logs in (
            ([], []),
            ((ignored_readings + self.HISTORY[0]) * 2, self.HISTORY[1] * 2),
        ):
            self.apply(stored, readings, logs)
            assert_same_rows(stored.metrics.read(), rows_before)

    @pytest.mark.parametrize("step", range(1, 8))
    def test_refresh_can_be_retried_after_failure_at_any_step(self, stored, step):
        with stopping(Journal, "append", on_call=step):
            self.apply(stored, *self.CORRECTIONS)
        assert_same_rows(self.apply(stored, *self.CORRECTIONS), self.CORRECTED)
