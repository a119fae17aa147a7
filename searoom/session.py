"""Recommended Spark configuration for these jobs. Results do not depend on these settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Configs that must be set before Spark starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Defaults that apply unless the cluster configuration already sets them.
_RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs hold two days of pings in state, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Messages compress so well that even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "searoom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended configuration. `settings` take precedence."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _RECOMMENDED_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
