import os
from pathlib import Path

import pytest

from fleetwatt import Fleet, build_session
from fleetwatt.session import using_settings
from tests.small_fleet import ASSETS, LOGS, READINGS
from tests.support import write_fleet
from tests.untidy_fleet import write_untidy_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "fleetwatt-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test queries finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset of about 120 assets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    """Path to a small synthetic dataset dominated by dirty records and edge cases."""
    return write_untidy_fleet(tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="session")
def small_fleet(spark, tmp_path_factory) -> Fleet:
    """A six-asset fleet, small enough to compute expected results by hand."""
    data_dir = tmp_path_factory.mktemp("small")
    return Fleet(
        spark,
        write_fleet(
            data_dir, assets=ASSETS, sensor_readings=READINGS, maintenance_logs=LOGS
        ),
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate a large asset table."""
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
