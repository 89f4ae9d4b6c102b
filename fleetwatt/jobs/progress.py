"""Progress tracking for jobs that write a folder of tables, to prevent reads of partially written output."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleetwatt.errors import InvalidLocationError
from fleetwatt.sources.filesystem import Journal

_log = logging.getLogger(__name__)


class RunTracker:
    """Tracks the runs that write one data ``product``, such as a warehouse, in a journal inside its ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, product: str):
        self._folder = folder
        self._product = product
        self._journal = Journal(spark, f"{folder}/_progress/{product}")

    def require_complete(self) -> None:
        """Raise if the folder was never written, or its last run was interrupted and left the tables inconsistent."""
        if not self._journal.latest().get("complete"):
            raise InvalidLocationError(
                f"{self._folder} holds no finished {self._product}; run the job that writes it"
            )

    @contextmanager
    def replacing(self) -> Iterator[None]:
        """Mark the folder as incomplete until the block completes successfully."""
        start_entry = self._journal.append(
            {"complete": False}, after=self._journal.latest()
        )
        yield
        self._journal.append({"complete": True}, after=start_entry)

    def run_stages(
        self, run_id: str, stages: Mapping[str, Callable[[], object]]
    ) -> None:
        """Run the stages in order. If the last run had the same ``run_id``, skip the stages it finished."""
        entry = self._journal.latest()
        if entry.get("run_id") != run_id:
            entry = self._journal.append(
                {"run_id": run_id, "finished": [], "complete": False}, after=entry
            )
        for name, stage in stages.items():
            if name in entry["finished"]:
                _log.info("run %s: skipping %s, which is finished", run_id, name)
                continue
            _log.info("run %s: starting %s", run_id, name)
            stage()
            finished = [*entry["finished"], name]
            update = {"finished": finished, "complete": stages.keys() <= set(finished)}
            entry = self._journal.append(entry | update, after=entry)
