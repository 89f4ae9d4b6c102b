"""Capture executed plans and task metrics for a block of code from a dedicated Spark event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Plans and metrics for a query, including its materialized intermediate results."""

    events: list[dict] = field(default_factory=list)

    def nodes(self, prefix: str) -> list[str]:
        """Return descriptions of the nodes whose name starts with ``prefix`` in each execution's final plan."""
        plans = {
            event["executionId"]: event["sparkPlanInfo"]
            for event in self.events
            if "sparkPlanInfo" in event
        }
        stack, matches = list(plans.values()), {}
        while stack:
            node = stack.pop()
            stack += node["children"]
            if node["nodeName"].startswith(prefix):
                # Deduplicate cached or reused nodes, which appear several times with identical metrics.
                matches[node["nodeName"], str(node["metrics"])] = (
                    f"{node['simpleString']} {node['metadata']}"
                )
        return list(matches.values())

    def scans_of(self, table: str) -> list[str]:
        return [
            scan for scan in self.nodes("Scan parquet") if f"/{table}.parquet" in scan
        ]

    def rows(self, group: str, metric: str) -> int:
        return sum(
            event["Task Metrics"][group][metric]
            for event in self.events
            if event.get("Task Metrics")
        )

    @property
    def rows_read(self) -> int:
        return self.rows("Input Metrics", "Records Read")

    @property
    def rows_shuffled(self) -> int:
        return self.rows("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def bytes_shuffled(self) -> int:
        return self.rows("Shuffle Write Metrics", "Shuffle Bytes Written")


@contextmanager
def recording(spark: SparkSession) -> Iterator[JobMetrics]:
    """Record Spark events within the block. The yielded metrics are populated only after it exits."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = JobMetrics()
    context.listenerBus().waitUntilEmpty()
    with tempfile.TemporaryDirectory() as log_dir:
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        log_uri = jvm.java.net.URI(f"file:{log_dir}")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir, "block"), encoding="utf-8") as log_file:
            metrics.events = list(map(json.loads, log_file))
