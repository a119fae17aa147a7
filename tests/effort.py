"""Collect metrics for a test's Spark jobs from a dedicated event log."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class JobMetrics:
    tasks: int
    shuffled_rows: int
    disk_bytes: int
    # Maximum shuffle records read and peak execution memory (sorts and aggregations) of any single task.
    task_rows: int
    task_bytes: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    tasks = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    shuffles, outputs = (
        [task[key] for task in tasks]
        for key in ("Shuffle Write Metrics", "Output Metrics")
    )
    return JobMetrics(
        tasks=len(tasks),
        shuffled_rows=sum(shuffle["Shuffle Records Written"] for shuffle in shuffles),
        disk_bytes=sum(shuffle["Shuffle Bytes Written"] for shuffle in shuffles)
        + sum(output["Bytes Written"] for output in outputs),
        task_rows=max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        ),
        task_bytes=max(task["Peak Execution Memory"] for task in tasks),
    )


def _capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line)
            for line in Path(log_dir, "events").read_text().splitlines()
        ]
