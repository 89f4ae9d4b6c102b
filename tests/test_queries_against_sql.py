"""Compare each named query with its DuckDB reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwatt.plans.index import duckdb_sql, has_sql, named_queries
from fleetwatt.session import using_settings
from tests.support import assert_same_rows, collect_tuples, run_duckdb, write_fleet

QUERIES = named_queries()

# The untidy dataset runs without broadcast joins to simulate a large fleet, in a time zone with a half-hour offset.
SETTINGS = {
    "sample": {},
    "untidy": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "empty": {},
}

ORDERED_QUERIES = {
    "asset_ranking",
    "asset_trend",
    "costliest_maintenance",
    "fleet_monthly_view",
    "low_efficiency_months",
    "maintenance_breakdown",
    "maintenance_by_type_view",
    "monthly_trend",
    "regional_comparison",
    "regional_efficiency_view",
    "sensor_anomalies",
    "underperformers",
}


@pytest.fixture(scope="module")
def folders(sample_dir, untidy_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "untidy": untidy_dir,
        "empty": write_fleet(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a (dtypes, rows) future per selected case. Small queries are latency-bound, so they run concurrently."""

    def run_query(name: str, fleet: str) -> tuple[list[tuple[str, str]], list[tuple]]:
        session = spark.newSession()
        with using_settings(session, SETTINGS[fleet]):
            result = QUERIES[name](session, folders[fleet])
            return result.dtypes, collect_tuples(result)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # PySpark cannot safely start its first streaming queries from multiple threads concurrently.
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        (case["name"], case["fleet"]): (
            stream_pool if case["name"].startswith("stream_") else batch_pool
        ).submit(run_query, **case)
        for case in selected_cases
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", SETTINGS)
@pytest.mark.parametrize("name", sorted(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(results, folders, name, fleet):
    expected_dtypes, expected_rows = run_duckdb(folders[fleet], duckdb_sql(name))
    assert expected_rows or fleet == "empty"
    dtypes, rows = results[name, fleet].result()
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows, ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize("fleet", ["empty"])
@pytest.mark.parametrize("name", sorted(name for name in QUERIES if not has_sql(name)))
def test_estimates_and_models_return_no_rows_for_empty_input(results, name, fleet):
    _, rows = results[name, fleet].result()
    assert rows == []
