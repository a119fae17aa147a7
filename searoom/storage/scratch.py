"""Persist intermediate results on shared storage so that they survive executor loss.

Scratch folders are created under spark.checkpoint.dir. They are deleted when the application exits or,
if created inside a `scratch_scope`, when that scope exits. The setting is required on a cluster. It is
optional only in local mode, where the driver and tasks share one file system.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from searoom.session import overridden
from searoom.storage.folders import Folder, TemporaryFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder accessible to all executors and return its path."""
    folder = TemporaryFolder(Folder(spark, _shared_root(spark)), f"searoom-{label}")
    if scope := _current_scope.get():
        scope.callback(folder.remove)
    return folder.path


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write a DataFrame to temporary Parquet files and read it back, using `spark` if given.

    Besides truncating the lineage, this gives Spark accurate size statistics, so later broadcast join
    decisions use the actual size rather than an estimate.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, label)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files after each action in a `with` block instead of at garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's file size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the `with` block on exit, so they do not accumulate in long jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
