"""Collect Spark execution metrics for a block of code using a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

_LISTENER_TIMEOUT_MS = 120_000


@dataclass
class ExecutionMetrics:
    read_rows: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    plans: str = ""


@contextmanager
def measure(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated when the block exits. ``plans`` holds each query's final physical plan."""
    metrics, plans = ExecutionMetrics(), {}
    with tempfile.TemporaryDirectory() as folder:
        with _capture_event_log(spark, Path(folder)):
            yield metrics
        events = Path(folder, "work").read_bytes().splitlines()
    for event in map(json.loads, events):
        if task_metrics := event.get("Task Metrics"):
            metrics.read_rows += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.written_rows += task_metrics["Output Metrics"]["Records Written"]
        elif plan := event.get("physicalPlanDescription"):
            plans[event["executionId"]] = plan.partition("== Initial Plan ==")[0]
    metrics.plans = "\n".join(plans.values())


@contextmanager
def _capture_event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(_LISTENER_TIMEOUT_MS)
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty(_LISTENER_TIMEOUT_MS)
        context.removeSparkListener(listener)
        listener.stop()
