"""Backtests of the streaming jobs: a dataset is replayed as a feed in steps, with a restart after each step.

The jobs' tables and checkpoints are stored in a scratch folder.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.sources.restore import restore_csv_files
from searoom.sources.tables import read_messages, read_table
from searoom.storage.folders import Folder
from searoom.storage.scratch import scratch_folder
from searoom.storage.store import Store
from searoom.streaming.csv_ingest import ingest_available_files, read_ingested
from searoom.streaming.detection import EncounterAlerts, JumpFilter, PairMinutes
from searoom.streaming.feed import replay, read_feed_stream
from searoom.streaming.jobs import StreamingJob
from searoom.streaming.monitors import AreaTraffic, LatestPositions, SilenceAlerts

REPLAY_STEPS = 3
# Larger datasets are replayed in more steps, down to one delivery per step, to bound the state size.
MESSAGES_PER_CORE = 1_000_000


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files as they land in a watched folder in arbitrary order, and return the ping table."""
    lines = read_table(spark, data_dir, "ais_csv_lines")
    input_dir = scratch_folder(spark, "watched")
    output_dir = scratch_folder(spark, "ingested")
    file_bucket = F.pmod(F.hash("file_name"), F.lit(REPLAY_STEPS))
    for step in range(REPLAY_STEPS):
        restore_csv_files(lines.filter(file_bucket == step), Folder(spark, input_dir))
        ingest_available_files(spark, input_dir, output_dir)
    return read_ingested(spark, output_dir)


def stream_gps_jump_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter GPS jumps from a stream in which a ping's predecessor may arrive up to a day later."""
    return backtest(JumpFilter, read_messages(spark, data_dir))


def stream_pair_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of moving vessels within 500 m of each other for each minute of the stream."""
    return backtest(PairMinutes, read_messages(spark, data_dir))


def stream_encounter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each encounter in the stream that is a suspected collision."""
    return backtest(EncounterAlerts, read_messages(spark, data_dir))


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal gaps of vessels under way in the area, with the time reporting resumed."""
    return backtest(SilenceAlerts, read_messages(spark, data_dir))


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transmitter's latest known position, upserted from the stream."""
    return backtest(LatestPositions, read_messages(spark, data_dir))


def stream_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reports and vessels per study area over a one-hour window that slides every 15 minutes."""
    areas = read_table(spark, data_dir, "study_areas")
    return backtest(partial(AreaTraffic, areas=areas), read_messages(spark, data_dir))


def backtest(
    job_factory: Callable[[DataFrame, Store], StreamingJob], messages: DataFrame
) -> DataFrame:
    """Replay `messages` through a streaming job and return its final result."""
    spark = messages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_steps = max(REPLAY_STEPS, messages.count() // (cores * MESSAGES_PER_CORE))
    feed_dir = scratch_folder(spark, "feed")
    job = job_factory(
        read_feed_stream(spark, feed_dir), Store(spark, scratch_folder(spark, "live"))
    )
    # State partitions are not coalesced, so use one per core. Latency does not matter in a backtest,
    # so disable no-data micro-batches and emit complete windows in the next replay step instead.
    job.stream_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    for _ in replay(messages, feed_dir, num_steps):
        job.catch_up()
    job.finish()
    return job.result()
