"""Collect Spark job metrics for a block of code from an event log scoped to that block."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Job count, input and output records, shuffle records and bytes written, and task result size in bytes."""

    jobs: int = 0
    read: int = 0
    written: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    returned_bytes: int = 0

    def add(self, event: dict) -> None:
        self.jobs += event["Event"] == "SparkListenerJobStart"
        if task_metrics := event.get("Task Metrics"):
            self.read += task_metrics["Input Metrics"]["Records Read"]
            self.written += task_metrics["Output Metrics"]["Records Written"]
            self.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.returned_bytes += task_metrics["Result Size"]


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a ``JobMetrics`` for the block. Its values are populated only when the block exits."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = JobMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "block").open(encoding="utf-8") as event_log:
            for line in event_log:
                metrics.add(json.loads(line))
