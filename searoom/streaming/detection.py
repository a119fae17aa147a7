"""Streaming encounter detection. Applies the batch operators to each micro-batch of complete minutes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import Study
from searoom.encounters import pairs
from searoom.encounters.pairs import MINUTE_COLUMNS, PAIR_KEY
from searoom.feed.screening import ALL_RULES, passes_rules
from searoom.functions.clock import SECONDS_PER_MINUTE, clock_minute
from searoom.functions.columns import ColumnOrName
from searoom.operators.copies import expand_duplicates
from searoom.storage.scratch import materialize
from searoom.storage.store import Transaction
from searoom.streaming.jobs import (
    OrderedStreamingJob,
    keys_with_event_time,
    with_ts_restored,
)
from searoom.tracks.steps import TRACK_ORDER, with_steps, drop_jumps

LAST_PING_TABLE = "last_pings"
OPEN_EPISODE_TABLE = "open_episodes"


class ScreenedMinuteJob(OrderedStreamingJob):
    """Base class for jobs that process on-time, screened pings in complete one-minute windows."""

    window_s = SECONDS_PER_MINUTE

    def concerns(self) -> Column:
        return passes_rules(ALL_RULES, self.study)

    def keys(self) -> list[ColumnOrName]:
        return keys_with_event_time("mmsi", "lat", "lon", "sog")


class JumpFilter(ScreenedMinuteJob):
    """Filters out GPS jumps and appends the remaining pings."""

    result_table = "clean_pings"

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            self.result_table,
            expand_duplicates(_drop_batch_jumps(batch_df, txn, self.study)),
        )


class PairMinutes(ScreenedMinuteJob):
    """Appends the pairs of moving vessels that were in close proximity during each complete minute."""

    result_table = "pair_minutes"

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        frames = pairs.close_frames(with_ts_restored(batch_df), self.study.close_m)
        txn.append(
            self.result_table, pairs.pair_minutes(frames).select(*MINUTE_COLUMNS)
        )


class EncounterAlerts(ScreenedMinuteJob):
    """Appends an alert for each finished episode that qualifies and came within collision distance."""

    result_table = "alerts"

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        latest_minute = batch_df.agg(F.max(clock_minute("window.start"))).first()[0]
        self._judge_episodes(batch_df, txn, open_minute=latest_minute)

    def absorb_last(self, batch_df: DataFrame, txn: Transaction) -> None:
        self._judge_episodes(batch_df, txn, open_minute=None)

    def _judge_episodes(
        self, batch_df: DataFrame, txn: Transaction, open_minute: int | None
    ) -> None:
        """Emit alerts for finished episodes. Those reaching `open_minute` may continue, so carry them forward."""
        study = self.study
        tracks = materialize(_drop_batch_jumps(batch_df, txn, study), "tracks")
        new_minutes = pairs.pair_minutes(pairs.close_frames(tracks, study.close_m))
        minutes = pairs.with_episodes(
            txn.read(OPEN_EPISODE_TABLE, like=new_minutes).unionByName(new_minutes)
        )
        last_minute = F.max("t_min").over(Window.partitionBy(*PAIR_KEY, "episode_no"))
        minutes = materialize(
            minutes.withColumn("last_minute", last_minute), "pair-minutes"
        )

        is_open = F.col("last_minute").eqNullSafe(open_minute)
        # Bound the state: one minute more than the limit is enough to detect that an episode is too long.
        is_recent = F.col("last_minute") - F.col("t_min") <= study.max_close_minutes
        txn.replace(
            OPEN_EPISODE_TABLE,
            minutes.filter(is_open & is_recent).select(*new_minutes.columns),
        )

        finished_episodes = pairs.summarise_episodes(minutes.filter(~is_open), study)
        alerts = finished_episodes.filter(
            F.col("qualifies") & (F.col("min_dist_m") < study.collision_m)
        )
        txn.append(self.result_table, alerts.drop("episode_no", "qualifies"))


def _drop_batch_jumps(batch_df: DataFrame, txn: Transaction, study: Study) -> DataFrame:
    """Drop GPS jumps from a micro-batch, seeding each vessel's track with its last ping from earlier batches."""
    new_pings = with_ts_restored(batch_df)
    previous_pings = _last_pings(txn.read(LAST_PING_TABLE, like=new_pings))
    txn.append(LAST_PING_TABLE, _last_pings(new_pings), merge=_last_pings)
    return drop_jumps(with_steps(previous_pings.unionByName(new_pings)), study)


def _last_pings(tracks: DataFrame) -> DataFrame:
    latest = tracks.groupBy("mmsi").agg(F.max(F.struct(*TRACK_ORDER)).alias("last"))
    return latest.select("mmsi", "last.*", F.lit(0).alias("copies"))
