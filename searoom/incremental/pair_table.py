"""Incrementally maintained pair summary that always matches a full recompute over all loaded messages.

A new ping can affect two minutes: its own, and that of the vessel's next ping, whose predecessor changes
and which may therefore become or cease to be a position jump. Pairs are recomputed only for these minutes,
and only the day partitions containing them are read and rewritten. Changed pairs are re-aggregated from
their daily aggregates, and only those pairs are written to the summary.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters import pairs
from searoom.encounters.pairs import MINUTE_COLUMNS, PAIR_KEY
from searoom.feed.screening import screen_messages
from searoom.functions.clock import clock_minute, minute_start, utc_day
from searoom.functions.columns import holds, total, weighted_mean
from searoom.operators.ranking import top_n_per_group
from searoom.sources.deliveries import pending_deliveries
from searoom.storage.scratch import materialize
from searoom.storage.store import Transaction, PartitionFilter, Store
from searoom.tracks.steps import TRACK_ORDER, to_tracks, with_steps, drop_jumps

SUMMARY_TABLE = "pair_summary"
# State for later loads: screened pings, each vessel's last ping per day, pair minutes and their daily aggregates.
TRACK_TABLE = "screened_tracks"
DAY_END_TABLE = "day_ends"
MINUTE_TABLE = "pair_minutes"
PAIR_DAY_TABLE = "pair_days"


def update_pair_summary(
    messages: DataFrame, store: Store, study: Study = DEFAULT_STUDY
) -> None:
    """Update the summary from complete deliveries, including late pings. Skips deliveries already loaded."""
    pending = pending_deliveries(messages, store)
    if pending is None:
        return
    snapshot = store.snapshot()
    with pending.load_into(store) as txn:
        new_tracks = to_tracks(screen_messages(pending.messages, study)).withColumn(
            "ping_day", utc_day("ts")
        )
        new_tracks = txn.append(TRACK_TABLE, new_tracks, by=["ping_day"])
        day_ends = _update_day_ends(txn, new_tracks)
        days = _find_affected_days(day_ends)

        existing_tracks = snapshot.read(
            TRACK_TABLE, new_tracks, _day_partition_filter(days)
        )
        # Unaffected days contribute only their last pings, with copies = 0, to serve as predecessors.
        boundary_pings = day_ends.filter(~F.col("ping_day").isin(days)).select(
            "mmsi", "last.*", F.lit(0).alias("copies"), "ping_day"
        )
        tracks, minutes = _get_affected_tracks(
            existing_tracks.unionByName(boundary_pings), new_tracks, study
        )
        changed_pairs = _update_minutes(txn, tracks, minutes, days, study)
        _update_summary(txn, changed_pairs, study)


def read_pair_summary(store: Store) -> DataFrame:
    """Return the current pair summary over all loaded deliveries."""
    return (
        _get_latest_per_pair(store.read(SUMMARY_TABLE))
        .filter(F.col("close_minutes") > 0)
        .drop("load_no")
    )


def _day_partition_filter(days: Collection[date]) -> PartitionFilter:
    return lambda partition: partition["ping_day"] in days


def _update_day_ends(txn: Transaction, new_tracks: DataFrame) -> DataFrame:
    """Update and return each vessel's `last` ping per day, with `has_new` marking days with new pings."""
    new_day_ends = new_tracks.groupBy("mmsi", "ping_day").agg(
        F.max(F.struct(*TRACK_ORDER)).alias("last")
    )
    existing_day_ends = txn.read(DAY_END_TABLE, like=new_day_ends).withColumn(
        "has_new", F.lit(False)
    )
    new_day_ends = txn.append(DAY_END_TABLE, new_day_ends).withColumn(
        "has_new", F.lit(True)
    )
    return (
        existing_day_ends.unionByName(new_day_ends)
        .groupBy("mmsi", "ping_day")
        .agg(F.max("last").alias("last"), F.some("has_new").alias("has_new"))
    )


def _find_affected_days(day_ends: DataFrame) -> list[date]:
    """Return the days with new pings, plus the next day on which each of those vessels reports."""
    prev_has_new = F.lag("has_new").over(Window.partitionBy("mmsi").orderBy("ping_day"))
    affected = day_ends.withColumn(
        "is_affected", F.col("has_new") | prev_has_new
    ).filter("is_affected")
    return [row.ping_day for row in affected.select("ping_day").distinct().collect()]


def _get_affected_tracks(
    existing_tracks: DataFrame, new_tracks: DataFrame, study: Study
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned tracks of all vessels within the affected minutes, along with those minutes."""
    flagged = existing_tracks.withColumn("is_new", F.lit(False)).unionByName(
        new_tracks.withColumn("is_new", F.lit(True))
    )
    merged = flagged.groupBy("mmsi", *TRACK_ORDER).agg(
        F.sum("copies").alias("copies"), F.some("is_new").alias("is_new")
    )
    steps = with_steps(merged, look_back=["is_new"]).select(
        *merged.drop("is_new").columns,
        "implied_knots",
        clock_minute("ts").alias("t_min"),
        holds(F.col("is_new") | F.col("prev_is_new")).alias("is_affected"),
    )
    steps = materialize(steps, "steps")
    minutes = steps.filter("is_affected").select("t_min").distinct()
    return drop_jumps(steps.join(minutes, "t_min", "left_semi"), study), minutes


def _update_minutes(
    txn: Transaction,
    tracks: DataFrame,
    minutes: DataFrame,
    days: list[date],
    study: Study,
) -> DataFrame:
    """Recompute pairs for the affected minutes and return the pairs with an old or new row in them."""
    recomputed = pairs.pair_minutes(pairs.close_frames(tracks, study.close_m)).select(
        *MINUTE_COLUMNS, utc_day(minute_start("t_min")).alias("ping_day")
    )
    existing = txn.read(MINUTE_TABLE, recomputed, _day_partition_filter(days))
    unchanged = existing.join(minutes, "t_min", "left_anti")
    updated = txn.replace(
        MINUTE_TABLE,
        recomputed.unionByName(unchanged),
        ["ping_day"],
        _day_partition_filter(days),
    )
    pair_days = _merge_summaries(
        updated.withColumn("close_minutes", F.lit(1)), [*PAIR_KEY, "ping_day"]
    )
    txn.replace(PAIR_DAY_TABLE, pair_days, ["ping_day"], _day_partition_filter(days))
    return (
        existing.unionByName(updated)
        .join(minutes, "t_min", "left_semi")
        .select(*PAIR_KEY)
        .distinct()
    )


def _update_summary(txn: Transaction, changed_pairs: DataFrame, study: Study) -> None:
    """Append a new summary row per changed pair. Pairs with no minutes left get a zero-minute tombstone."""
    pair_days = txn.read(PAIR_DAY_TABLE).join(changed_pairs, PAIR_KEY, "left_semi")
    summary = _merge_summaries(
        pair_days.unionByName(changed_pairs, allowMissingColumns=True), PAIR_KEY
    )
    changes = summary.withColumns(
        {"qualifies": pairs.qualifies(study), "load_no": F.lit(txn.version)}
    )
    txn.append(SUMMARY_TABLE, changes, merge=_get_latest_per_pair)


def _merge_summaries(partial_summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial summaries that cover disjoint minutes of the same pairs."""
    return partial_summaries.groupBy(*keys).agg(
        F.min("min_dist_m").alias("min_dist_m"),
        total("close_minutes").alias("close_minutes"),
        *(
            weighted_mean(f"mean_sog_{side}", "close_minutes").alias(f"mean_sog_{side}")
            for side in "ab"
        ),
    )


def _get_latest_per_pair(changes: DataFrame) -> DataFrame:
    return top_n_per_group(changes, PAIR_KEY, [F.desc("load_no")], 1, "age").drop("age")
