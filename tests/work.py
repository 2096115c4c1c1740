"""Collect I/O and shuffle metrics from Spark's event log for the jobs run in a ``with`` block."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Totals over all tasks. By stage, ``shuffled`` holds shuffle records written and ``received`` those read by each task."""

    bytes_read: int = 0
    rows_read: int = 0
    bytes_shuffled: int = 0
    bytes_written: int = 0
    shuffled: Counter = field(default_factory=Counter)
    received: defaultdict = field(default_factory=lambda: defaultdict(list))
    plans: list[dict] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[TaskMetrics]:
    """Yield metrics that are populated on context exit. The event log is written to ``folder``, which must not exist yet."""
    folder.mkdir()
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = TaskMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    final_plans = {}
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            final_plans[event["executionId"]] = event["sparkPlanInfo"]
        if task_metrics := event.get("Task Metrics"):
            metrics.bytes_read += task_metrics["Input Metrics"]["Bytes Read"]
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.bytes_written += task_metrics["Output Metrics"]["Bytes Written"]
            metrics.shuffled[event["Stage ID"]] += task_metrics[
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]
            metrics.received[event["Stage ID"]].append(
                task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
    metrics.plans.extend(final_plans.values())


def operators(plan: dict, in_codegen: bool = False) -> Iterator[tuple[str, bool]]:
    """Yield the description of each operator in a ``TaskMetrics.plans`` entry and whether it ran in whole-stage codegen."""
    yield plan["simpleString"], in_codegen
    children_in_codegen = plan["nodeName"].startswith("WholeStageCodegen") or (
        in_codegen and plan["nodeName"] != "InputAdapter"
    )
    for child in plan["children"]:
        yield from operators(child, children_in_codegen)
