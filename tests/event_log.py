"""Collect job execution metrics from the Spark event log."""

import json
from collections import Counter
from dataclasses import dataclass
from typing import Any


@dataclass
class JobMetrics:
    """A job's `result`, shuffle bytes, and executed plan nodes with their output row counts."""

    result: Any
    shuffled_bytes: int
    nodes: list[tuple[dict, int]]

    def rows_read(self, location, column=""):
        """Count the rows decoded by scans of `location`, optionally only those reading `column`."""
        return sum(
            n_rows
            for node, n_rows in self.nodes
            if str(location) in node["metadata"].get("Location", "")
            and column in node["metadata"]["ReadSchema"]
        )

    def rows_from(self, node_name):
        """Count the output rows of plan nodes whose name contains `node_name`."""
        return sum(
            n_rows for node, n_rows in self.nodes if node_name in node["nodeName"]
        )

    @property
    def pages_parsed(self):
        return self.rows_from("ArrowEvalPython")


def measure_work(spark, tmp_path_factory, job):
    context = spark.sparkContext._jsc.sc()
    log_dir = tmp_path_factory.mktemp("events")
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener_args = (
        context.applicationAttemptId(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", *listener_args, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        result = job()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    nodes = {}
    row_counts = Counter()
    shuffled_bytes = 0
    for event in map(json.loads, (log_dir / "job").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            nodes.update(_iter_row_count_metrics(event["sparkPlanInfo"]))
        if metrics := event.get("Task Metrics"):
            shuffled_bytes += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            accumulators = event["Task Info"]["Accumulables"]
            row_counts.update(
                {
                    acc["ID"]: int(acc["Update"])
                    for acc in accumulators
                    if _is_row_count_metric(acc["Name"])
                }
            )
    return JobMetrics(
        result,
        shuffled_bytes,
        [(node, row_counts[acc_id]) for acc_id, node in nodes.items()],
    )


def _is_row_count_metric(name):
    return name == "number of output rows"


def _iter_row_count_metrics(node):
    yield from (
        (m["accumulatorId"], node)
        for m in node["metrics"]
        if _is_row_count_metric(m["name"])
    )
    for child in node["children"]:
        yield from _iter_row_count_metrics(child)
