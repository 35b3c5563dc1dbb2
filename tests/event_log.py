"""Capture the executed plans and shuffle metrics of a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tests.helpers import settings


class ExecutedPlans:
    """The nodes of the final physical plans, excluding reused subtrees."""

    def __init__(self):
        self.nodes: list[dict] = []
        self.rows_shuffled = 0
        self.most_rows_sent = 0
        self.most_rows_fetched = 0

    def add(self, node: dict) -> None:
        self.nodes.append(node)
        if not node["nodeName"].startswith("Reused"):
            for child in node["children"]:
                self.add(child)

    def scans(self, table: str) -> list[dict]:
        """Return the metadata of each file scan whose path contains ``table``."""
        return [
            n["metadata"]
            for n in self.nodes
            if table in n["metadata"].get("Location", "")
        ]

    def shuffled(self, partitioning: str) -> list[list[dict]]:
        """Return the map-stage operators, top-down, for each shuffle with this partitioning."""

        def walk_stage(node: dict) -> Iterator[dict]:
            for child in node["children"]:
                if not child["nodeName"].endswith(("QueryStage", "Exchange")):
                    yield child
                    yield from walk_stage(child)

        prefix = f"Exchange {partitioning}"
        return [
            list(walk_stage(n))
            for n in self.nodes
            if n["simpleString"].startswith(prefix)
        ]


@contextmanager
def recording(spark: SparkSession, folder: Path) -> Iterator[ExecutedPlans]:
    """Log the block's Spark events to ``folder``. The result is populated when the block exits."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    executions = ExecutedPlans()
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            yield executions
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(line) for line in (folder / "events").read_bytes().splitlines()
    ]
    plans = {
        e["executionId"]: e["sparkPlanInfo"] for e in events if "sparkPlanInfo" in e
    }
    for plan in plans.values():
        executions.add(plan)
    writes = (
        e["Task Metrics"]["Shuffle Write Metrics"]
        for e in events
        if "Task Metrics" in e
    )
    rows_written = [write["Shuffle Records Written"] for write in writes]
    executions.rows_shuffled, executions.most_rows_sent = sum(rows_written), max(
        rows_written, default=0
    )
    reads = (
        e["Task Metrics"]["Shuffle Read Metrics"] for e in events if "Task Metrics" in e
    )
    executions.most_rows_fetched = max(
        (read["Total Records Read"] for read in reads), default=0
    )
