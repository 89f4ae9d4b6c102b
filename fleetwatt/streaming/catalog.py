"""Registry of streaming jobs by name, with their input tables and output readers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwatt.sources.fleet import Fleet
from fleetwatt.sources.schemas import ASSETS, LOGS, READING_LINES, READINGS, Table
from fleetwatt.streaming import alerts, backfill, board, repairs, rollups


@dataclass(frozen=True)
class StreamJob:
    """Wraps a ``start_*`` function that takes the static (``fixed``) tables followed by the ``streamed`` tables."""

    run: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    streamed: tuple[Table, ...]
    fixed: tuple[Table, ...] = ()

    def start(
        self,
        fleet: Fleet,
        read_stream: Callable[[Table], DataFrame],
        output_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        return self.run(
            *map(fleet.read, self.fixed),
            *map(read_stream, self.streamed),
            output_dir,
            every
        )


STREAMS = {
    "anomaly_alerts": StreamJob(
        alerts.start_anomaly_alerts, alerts.read_alerts, (READINGS,), (ASSETS,)
    ),
    "fault_sessions": StreamJob(
        alerts.start_fault_sessions, alerts.read_incidents, (READINGS,)
    ),
    "alert_repairs": StreamJob(
        repairs.start_alert_repairs, repairs.read_links, (READINGS, LOGS)
    ),
    "sensor_monthly": StreamJob(
        rollups.start_sensor_monthly, rollups.read_monthly, (READINGS,)
    ),
    "maintenance_monthly": StreamJob(
        rollups.start_maintenance_monthly, rollups.read_monthly, (LOGS,)
    ),
    "regional_windows": StreamJob(
        rollups.start_regional_windows, rollups.read_windows, (READINGS,), (ASSETS,)
    ),
    "asset_state": StreamJob(
        board.start_asset_state, board.read_board, (READINGS,), (ASSETS,)
    ),
    "logger_backfill": StreamJob(
        backfill.start_logger_backfill,
        backfill.read_added,
        (READING_LINES,),
        (READINGS,),
    ),
}
