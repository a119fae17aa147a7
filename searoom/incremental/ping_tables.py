"""Persisted ping tables: one partitioned by delivery day, the other by report day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import DayRange
from searoom.feed.pings import PING_COLUMNS, to_pings
from searoom.functions.clock import utc_day
from searoom.functions.columns import sum_if
from searoom.sources.deliveries import day_in, delivered_in, delivery_days
from searoom.storage.store import Store

DELIVERY_TABLE = "pings_by_delivery"
REPORT_DAY_TABLE = "pings_by_report_day"


def ingest_days(messages: DataFrame, store: Store, days: DayRange) -> None:
    """Append pings from deliveries in the date range that are not yet stored. Run numbers start at 1."""
    snapshot = store.snapshot()
    run_no = (snapshot.last_serial("ingest") or 0) + 1
    loaded_days = [
        partition["file_day"] for partition in snapshot.partitions(DELIVERY_TABLE)
    ]
    pending = messages.filter(delivered_in(days) & ~F.col("file_day").isin(loaded_days))
    pings = to_pings(pending).select(
        *PING_COLUMNS, F.lit(run_no).alias("loaded_by_run"), "file_day"
    )
    with store.load("ingest", serial=run_no) as txn:
        txn.append(DELIVERY_TABLE, pings, by=["file_day"])


def describe_deliveries(store: Store, days: DayRange) -> DataFrame:
    """Return the ingest run number and ping statistics for each delivery day in the range."""
    daily_stats = (
        store.read(DELIVERY_TABLE)
        .filter(delivered_in(days))
        .groupBy("file_day")
        .agg(
            F.min("loaded_by_run").alias("loaded_by_run"),
            F.count("*").alias("pings"),
            F.count_distinct("mmsi").alias("vessels"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return (
        _build_date_spine(store.spark, days)
        .join(daily_stats, "file_day", "left")
        .fillna(0, ["pings", "vessels"])
    )


def merge_deliveries(messages: DataFrame, store: Store) -> None:
    """Write pings from complete deliveries by report day, overwriting earlier loads of those deliveries.

    Each report day is subpartitioned by delivery, so late-arriving rows never force a full-day rewrite.
    """
    file_days = set(delivery_days(messages))
    pings = to_pings(messages).select(
        *PING_COLUMNS, utc_day("ts").alias("ping_day"), "file_day"
    )
    with store.load("merge") as txn:
        txn.replace(
            REPORT_DAY_TABLE,
            pings,
            by=["ping_day", "file_day"],
            where=lambda partition: partition["file_day"] in file_days,
        )


def read_report_days(store: Store, days: DayRange) -> DataFrame:
    """Read the pings for a range of report days. Other partitions are pruned before file listing."""
    pings = store.snapshot().read(
        REPORT_DAY_TABLE, where=lambda part: days.first <= part["ping_day"] <= days.last
    )
    return pings.filter(day_in("ping_day", days))


def describe_report_days(store: Store) -> DataFrame:
    """Return ping, vessel and delivery statistics for each report day."""
    per_delivery = (
        store.read(REPORT_DAY_TABLE).groupBy("ping_day", "file_day", "mmsi").count()
    )
    return per_delivery.groupBy("ping_day").agg(
        F.sum("count").alias("pings"),
        sum_if(F.col("file_day") > F.col("ping_day"), "count").alias("late_pings"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count_distinct("file_day").alias("deliveries"),
        F.max("file_day").alias("last_file_day"),
    )


def _build_date_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    date_sequence = F.sequence(F.lit(days.first), F.lit(days.last))
    return spark.range(1, numPartitions=1).select(
        F.explode(date_sequence).alias("file_day")
    )
