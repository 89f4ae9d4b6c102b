import pytest

from fleetwatt.session import using_settings


@pytest.fixture
def as_if_large(spark, no_broadcast):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate a large corpus."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
