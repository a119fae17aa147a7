"""Backfill jobs that incrementally load a dataset's deliveries into persisted tables.

The default schedules include overlapping and repeated ranges, as production schedules do. Tables are
written to `output`, or to a scratch directory if it is not set.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_STUDY, DayRange
from searoom.incremental import pair_table, ping_tables, vessel_table
from searoom.sources.deliveries import delivered_in
from searoom.sources.tables import read_messages
from searoom.storage.scratch import scratch_folder
from searoom.storage.store import Store


def _december_range(first_day: int | None, last_day: int | None) -> DayRange:
    return DayRange(
        date(2021, 12, first_day) if first_day else date.min,
        date(2021, 12, last_day) if last_day else date.max,
    )


INGEST_SCHEDULE = (
    _december_range(13, 13),
    _december_range(10, 15),
    _december_range(1, 31),
)
MERGE_SCHEDULE = (
    _december_range(None, 15),
    _december_range(14, None),
    _december_range(20, 20),
)
VESSEL_SCHEDULE = (
    _december_range(None, 10),
    _december_range(11, 20),
    _december_range(21, None),
    _december_range(11, 20),
)
PAIR_SCHEDULE = (
    _december_range(None, 12),
    _december_range(13, 13),
    _december_range(14, 14),
    _december_range(15, None),
)


def ingest_pending_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Sequence[DayRange] = INGEST_SCHEDULE,
) -> DataFrame:
    """Ingest ranges of deliveries, skipping days already loaded, and report which run loaded each day."""
    store = Store(spark, output or scratch_folder(spark, "pings"))
    for days in schedule:
        ping_tables.ingest_days(read_messages(spark, data_dir), store, days)
    return ping_tables.describe_deliveries(store, DEFAULT_STUDY.period)


def merge_late_pings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Sequence[DayRange] = MERGE_SCHEDULE,
) -> DataFrame:
    """Merge pings, including late and redelivered ones, into report-day partitions and summarise each day."""
    store = Store(spark, output or scratch_folder(spark, "pings"))
    for days in schedule:
        ping_tables.merge_deliveries(_read_deliveries(spark, data_dir, days), store)
    return ping_tables.describe_report_days(store)


def vessel_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Sequence[DayRange] = VESSEL_SCHEDULE,
) -> DataFrame:
    """Incrementally upsert vessels with their most frequent name, type and IMO number, and return the table."""
    store = Store(spark, output or scratch_folder(spark, "vessels"))
    for days in schedule:
        vessel_table.upsert_vessels(_read_deliveries(spark, data_dir, days), store)
    return store.read(vessel_table.VESSEL_TABLE)


def incremental_pair_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Sequence[DayRange] = PAIR_SCHEDULE,
) -> DataFrame:
    """Build the pair summary incrementally, recomputing only the minutes affected by each load."""
    store = Store(spark, output or scratch_folder(spark, "pairs"))
    for days in schedule:
        pair_table.update_pair_summary(_read_deliveries(spark, data_dir, days), store)
    return pair_table.read_pair_summary(store)


def _read_deliveries(spark: SparkSession, data_dir: str, days: DayRange) -> DataFrame:
    return read_messages(spark, data_dir).filter(delivered_in(days))
