"""Live feed source: Parquet message files that land in a folder in delivery order."""

from collections.abc import Iterator
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import DayRange
from searoom.functions.clock import utc_day
from searoom.sources.deliveries import delivered_in, delivery_days
from searoom.sources.schema import MESSAGE_SCHEMA
from searoom.storage.named_files import ANY_FILE_AGE

# Allowed lateness: a ping is on time if delivered on its event date or at most this many days later.
MAX_DELAY_DAYS = 1


def read_feed_stream(
    spark: SparkSession, feed_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the messages in `feed_dir`, reading at most `max_files` files per micro-batch."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**ANY_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(feed_dir)


def is_on_time() -> Column:
    """Return a predicate for pings delivered on their event date or up to `MAX_DELAY_DAYS` later."""
    return F.datediff("file_day", utc_day("ts")).between(0, MAX_DELAY_DAYS)


def replay(messages: DataFrame, feed_dir: str, num_steps: int) -> Iterator[DayRange]:
    """Replay stored deliveries into `feed_dir` in order, yielding each step's day range once it is written."""
    days = delivery_days(messages)
    chunks = batched(days, max(1, ceil(len(days) / num_steps)))
    for day_range in [DayRange(chunk[0], chunk[-1]) for chunk in chunks] or [
        DayRange()
    ]:
        messages.filter(delivered_in(day_range)).write.mode("append").parquet(feed_dir)
        yield day_range
