"""Streaming traffic monitors: signal gap alerts, latest vessel positions and traffic counts per area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.feed import screening
from searoom.feed.areas import assign_areas
from searoom.feed.pings import to_pings
from searoom.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
)
from searoom.functions.columns import ColumnOrName, holds
from searoom.functions.geo import is_located
from searoom.storage.scratch import materialize
from searoom.storage.store import Transaction, Store
from searoom.streaming.jobs import (
    FEED_CLOCK,
    StreamingJob,
    OrderedStreamingJob,
    keys_with_event_time,
    with_ts_restored,
)
from searoom.tracks.segments import SIGNAL_GAP_S


class SilenceAlerts(OrderedStreamingJob):
    """Emits an alert when a vessel under way in the area sends no pings for more than ten minutes.

    The batch that detects a gap appends a provisional alert to `provisional_table`, and the batch in which
    the vessel reappears appends its resumed_ts. A late ping may still fill the gap, so alerts are finalized
    in `result_table` once the watermark passes. `result` returns the finalized alerts plus any later
    provisional ones. Writes are incremental: the two last-seen tables hold one row per vessel and batch.
    """

    result_table = "ended_silences"
    provisional_table = "provisional_silences"
    settled_heard_table = "last_heard"
    lately_heard_table = "lately_heard"

    # The window length equals the gap threshold, so no gap can fall entirely within one window.
    window_s = SIGNAL_GAP_S

    def concerns(self) -> Column:
        return F.lit(True)

    def keys(self) -> list[ColumnOrName]:
        return ["mmsi"]

    def measures(self) -> list[Column]:
        is_under_way = screening.passes_rules(screening.ALL_RULES, self.study) & (
            F.col("sog") >= self.study.min_mean_knots
        )
        under_way = F.when(is_under_way, F.struct("lat", "lon", "sog"))
        return [
            F.min("ts").alias("first_ts"),
            F.max(F.struct("ts", under_way.alias("under_way"))).alias("last"),
        ]

    def preview(
        self, batch_df: DataFrame, txn: Transaction, max_event_time_s: int
    ) -> None:
        prev_max_ts, max_ts = (
            F.timestamp_seconds(F.lit(s).cast("long"))
            for s in (txn.last_serial(FEED_CLOCK), max_event_time_s)
        )
        windows = self._continue(batch_df, txn, self.lately_heard_table)
        already_alerted = F.col("resumed_ts").isNull() & holds(
            seconds_between("last.ts", prev_max_ts) > SIGNAL_GAP_S
        )
        alert_updates = self._silent_until(
            windows.filter(~already_alerted), F.coalesce("resumed_ts", max_ts)
        )
        txn.append(self.provisional_table, alert_updates, merge=self._merge_alerts)

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        windows = self._continue(batch_df, txn, self.settled_heard_table)
        txn.append(self.result_table, self._silent_until(windows, F.col("resumed_ts")))

    def absorb_last(self, batch_df: DataFrame, txn: Transaction) -> None:
        self.absorb(batch_df, txn)
        last_seen = self._last_heard(txn.read(self.settled_heard_table))
        end_ts = F.timestamp_seconds(F.lit(txn.last_serial(FEED_CLOCK)).cast("long"))
        null_ts = F.lit(None).cast("timestamp")
        txn.replace(
            self.provisional_table,
            self._silent_until(last_seen.withColumn("resumed_ts", null_ts), end_ts),
        )

    def result(self) -> DataFrame:
        snapshot = self.store.snapshot()
        provisional_alerts = self._merge_alerts(snapshot.read(self.provisional_table))
        finalized = snapshot.read(
            self.settled_heard_table, like=self._last_heard(self._windows())
        )
        pending_alerts = (
            provisional_alerts.join(
                finalized.groupBy("mmsi").agg(F.max("last.ts").alias("settled_ts")),
                "mmsi",
                "left",
            )
            .filter(~holds(F.col("last_ts") < F.col("settled_ts")))
            .drop("settled_ts")
        )
        return snapshot.read(self.result_table, like=pending_alerts).unionByName(
            pending_alerts
        )

    def _continue(
        self, batch_df: DataFrame, txn: Transaction, state_table: str
    ) -> DataFrame:
        """Update `state_table` and return each vessel's last stored and newer windows, each with its resumed_ts."""
        new_windows = batch_df.drop("window")
        last_seen = self._last_heard(
            txn.read(state_table, like=new_windows.drop("first_ts"))
        )
        txn.append(state_table, self._last_heard(new_windows), merge=self._last_heard)
        # Skew is bounded: a vessel has one row per ten minutes here, regardless of its reporting rate.
        vessel_window = Window.partitionBy("mmsi")
        known_ts = F.max(F.when(F.col("first_ts").isNull(), F.col("last.ts"))).over(
            vessel_window
        )
        return (
            last_seen.unionByName(new_windows, allowMissingColumns=True)
            .withColumn("known_ts", known_ts)
            .filter(~holds(F.col("last.ts") < F.col("known_ts")))
            .withColumn(
                "resumed_ts",
                F.lead("first_ts").over(vessel_window.orderBy("last.ts", "first_ts")),
            )
        )

    @staticmethod
    def _last_heard(windows: DataFrame) -> DataFrame:
        return windows.groupBy("mmsi").agg(F.max("last").alias("last"))

    @staticmethod
    def _merge_alerts(alert_updates: DataFrame) -> DataFrame:
        merged = alert_updates.groupBy("mmsi", "last_ts").agg(
            F.min("resumed_ts").alias("resumed_ts"),
            F.max(F.struct("lat", "lon", "sog")).alias("ping"),
        )
        return merged.select("mmsi", "last_ts", "resumed_ts", "ping.*")

    @staticmethod
    def _silent_until(windows: DataFrame, end_ts: Column) -> DataFrame:
        """Return alerts for windows whose last ping was under way and more than ten minutes before `end_ts`."""
        has_gap = seconds_between("last.ts", end_ts) > SIGNAL_GAP_S
        return windows.filter(F.col("last.under_way").isNotNull() & has_gap).select(
            "mmsi", F.col("last.ts").alias("last_ts"), "resumed_ts", "last.under_way.*"
        )


class LatestPositions(StreamingJob):
    """Upserts each transmitter's latest located ping and its ping count, regardless of arrival order.

    Each batch writes rows only for the transmitters it contains. Rows are merged on read and during compaction.
    """

    result_table = "latest_positions"

    _POSITION = ("ts", "lat", "lon", "sog", "nav_status")

    def stream(self) -> DataFrame:
        located_pings = to_pings(self.messages.filter(is_located()))
        return located_pings.select("mmsi", *self._POSITION, F.lit(1).alias("pings"))

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(self.result_table, self._merge(batch_df), merge=self._merge)

    def result(self) -> DataFrame:
        return self._merge(super().result())

    def _merge(self, positions: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*self._POSITION)).alias("latest")
        return (
            positions.groupBy("mmsi")
            .agg(latest, F.sum("pings").alias("pings"))
            .select("mmsi", "latest.*", "pings")
        )


class AreaTraffic(OrderedStreamingJob):
    """Appends distinct report and vessel counts per area for each complete one-hour sliding window."""

    result_table = "area_traffic"
    open_table = "open_hours"

    window_s = 15 * SECONDS_PER_MINUTE

    def __init__(
        self,
        messages: DataFrame,
        store: Store,
        areas: DataFrame,
        study: Study = DEFAULT_STUDY,
    ) -> None:
        super().__init__(messages, store, study)
        self.areas = areas

    def concerns(self) -> Column:
        return is_located()

    def keys(self) -> list[ColumnOrName]:
        return keys_with_event_time("mmsi", "lat", "lon")

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        max_window_end_s = batch_df.agg(F.unix_seconds(F.max("window.end"))).first()[0]
        self._count(
            batch_df,
            txn,
            F.unix_seconds("window_start") + SECONDS_PER_HOUR <= max_window_end_s,
        )

    def absorb_last(self, batch_df: DataFrame, txn: Transaction) -> None:
        self._count(batch_df, txn, F.lit(True))

    def _count(
        self, batch_df: DataFrame, txn: Transaction, is_complete: Column
    ) -> None:
        """Append totals for complete windows and carry the per-vessel counts of open windows to the next batch."""
        sliding_window = F.window(
            "ts", f"{SECONDS_PER_HOUR} seconds", f"{self.window_s} seconds"
        )
        new_counts = (
            assign_areas(with_ts_restored(batch_df), self.areas)
            .groupBy("area_id", sliding_window["start"].alias("window_start"), "mmsi")
            .agg(F.count("*").alias("reports"))
        )
        counts = materialize(
            txn.read(self.open_table, like=new_counts).unionByName(new_counts),
            "area-counts",
        )
        txn.replace(self.open_table, counts.filter(~is_complete))
        hourly_totals = (
            counts.filter(is_complete)
            .groupBy("area_id", "window_start")
            .agg(
                F.sum("reports").alias("reports"),
                F.count_distinct("mmsi").alias("vessels"),
            )
        )
        txn.append(self.result_table, hourly_totals)
