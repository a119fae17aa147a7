"""Streaming ingestion of raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from searoom.feed.pings import PING_COLUMNS, to_pings
from searoom.session import overridden
from searoom.sources.csv_files import read_csv_stream
from searoom.sources.schema import RECORD_FIELDS

_TABLE_SCHEMA = "file_name string, ts timestamp, " + ", ".join(
    f"{name} {RECORD_FIELDS[name].simpleString()}"
    for name in PING_COLUMNS
    if name != "ts"
)
_OPEN_COST_BYTES = 64 << 10


def start_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str, **trigger
) -> StreamingQuery:
    """Start or resume a query that appends pings from new files in `input_dir` to the table in `output_dir`.

    Spark's file source and file sink both keep a metadata log, so each file is ingested exactly once.
    """
    pings = to_pings(read_csv_stream(spark, input_dir)).select(
        "file_name", *PING_COLUMNS
    )
    return pings.writeStream.trigger(**trigger).start(
        f"{output_dir}/pings", "parquet", checkpointLocation=f"{output_dir}/_checkpoint"
    )


def ingest_available_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Ingest all files that have arrived since the last run, then stop.

    The task count scales with the backlog's size in bytes. By default, Spark launches one task per file just
    to look up its size, plus one read task for every few dozen files, however small they are.
    """
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
    }
    # The file source reads the session config, not the query's copy, so keep the overrides until the query ends.
    with overridden(spark, small_file_conf):
        query = start_csv_ingest(spark, input_dir, output_dir, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the pings from all committed micro-batches."""
    return spark.read.schema(_TABLE_SCHEMA).parquet(f"{output_dir}/pings")
