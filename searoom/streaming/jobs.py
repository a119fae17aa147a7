"""Base classes for streaming jobs: one processes rows on arrival, the other buffers them to allow for late data."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searoom.config import DEFAULT_STUDY, Study
from searoom.feed.pings import PING_COLUMNS, to_pings
from searoom.functions.clock import SECONDS_PER_DAY, time_bucket
from searoom.functions.columns import ColumnOrName
from searoom.session import overridden
from searoom.storage.scratch import materialize, scratch_scope
from searoom.storage.store import Transaction, Store
from searoom.streaming.feed import MAX_DELAY_DAYS, is_on_time

logger = logging.getLogger(__name__)

BATCH_LOAD_PREFIX = "micro-batch"
SET_ASIDE_TABLE = "set_aside"

# Id under which the store records the max event time of the accepted pings, in epoch seconds.
FEED_CLOCK = "feed clock"

_FINAL_LOAD_ID = "end of feed"
# Deliveries arrive in order, and the on-time pings in each span the delivery day plus the allowed lateness.
_WATERMARK_S = (MAX_DELAY_DAYS + 1) * SECONDS_PER_DAY


class StreamingJob(ABC):
    """Incrementally maintains `result_table` in a store from a stream of messages.

    Each micro-batch commits as one transaction, so replaying a batch after a restart is idempotent.
    `stream_settings` holds Spark config overrides that apply only to this job's query.
    """

    result_table: str

    def __init__(
        self, messages: DataFrame, store: Store, study: Study = DEFAULT_STUDY
    ) -> None:
        self.messages = messages
        self.store = store
        self.study = study
        self.checkpoint = f"{store.path}/_checkpoint"
        self.stream_settings: dict[str, str] = {}

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Apply one micro-batch to the store's tables."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. `trigger` is passed to DataStreamWriter.trigger."""
        writer = self.stream().writeStream.trigger(**trigger)
        # A streaming query copies the session config at start, so the overrides outlive this block.
        with overridden(self.store.spark, self.stream_settings):
            return writer.foreachBatch(self._take_batch).start(
                checkpointLocation=self.checkpoint
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def finish(self) -> None:
        """Process the remaining data at the end of the feed."""
        self.catch_up()

    def result(self) -> DataFrame:
        """Return the results committed so far."""
        return self.store.read(self.result_table)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.has_load(BATCH_LOAD_PREFIX, batch_id):
            with self.store.load(BATCH_LOAD_PREFIX, serial=batch_id) as txn:
                self.absorb(batch_df, txn)


class OrderedStreamingJob(StreamingJob):
    """A streaming job that processes complete tumbling windows of `window_s` seconds in event-time order.

    Pings pass through a watermarked window aggregation, so Spark's state store acts as a reorder buffer:
    it holds each window until no more on-time pings can arrive for it. State is keyed by window, which
    spreads a high-volume vessel's backlog across all tasks.

    Each micro-batch also carries the newly arrived pings, which the job can `preview`. Rejected pings are
    quarantined in `set_aside` with a reason: untimely, or out_of_order if their window had already closed.
    """

    window_s: int

    @abstractmethod
    def concerns(self) -> Column:
        """Return a predicate that selects the pings relevant to this job."""

    @abstractmethod
    def keys(self) -> list[ColumnOrName]:
        """Return the grouping keys used within each window."""

    def measures(self) -> list[Column]:
        """Return the aggregates per group. Only count, min and max are supported, as their state is their result."""
        return [F.count("*").alias("copies")]

    def preview(
        self, batch_df: DataFrame, txn: Transaction, max_event_time_s: int
    ) -> None:
        """Process the partial windows of newly arrived pings. `max_event_time_s` includes this batch."""

    def absorb_last(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Process the final windows at the end of the feed."""
        self.absorb(batch_df, txn)

    def stream(self) -> DataFrame:
        arrivals = to_pings(self.messages).filter(self.concerns() | ~is_on_time())
        arrivals = arrivals.select(F.struct(*PING_COLUMNS, "file_day").alias("arrived"))
        return (
            self._windows()
            .select(F.struct("*").alias("complete"))
            .unionByName(arrivals, allowMissingColumns=True)
        )

    def start(self, **trigger) -> StreamingQuery:
        if self.store.has_load(_FINAL_LOAD_ID):
            raise RuntimeError(f"The feed of {self.store.path} has been declared ended")
        return super().start(**trigger)

    def finish(self) -> None:
        """Process the remaining data and flush the buffered windows. The job cannot be restarted afterwards."""
        if not self.store.has_load(_FINAL_LOAD_ID):
            super().finish()
            with self.store.load(_FINAL_LOAD_ID) as txn:
                self.absorb_last(materialize(self._held_windows(), "batch"), txn)

    def set_aside(self) -> DataFrame:
        """Return the quarantined pings with their rejection reasons."""
        pings = to_pings(self.messages).select(
            *PING_COLUMNS, "file_day", F.lit("").alias("reason")
        )
        return self.store.snapshot().read(SET_ASIDE_TABLE, like=pings)

    def _in_windows(self, pings: DataFrame) -> DataFrame:
        return pings.groupBy(
            F.window("ts", f"{self.window_s} seconds"), *self.keys()
        ).agg(*self.measures())

    def _windows(self) -> DataFrame:
        valid_pings = to_pings(self.messages).filter(self.concerns() & is_on_time())
        return self._in_windows(
            valid_pings.withWatermark("ts", f"{_WATERMARK_S} seconds")
        )

    def _held_windows(self) -> DataFrame:
        """Read the buffered windows from Spark's state store, which names columns after their aggregate functions."""
        state_df = self.store.spark.read.format("statestore").load(self.checkpoint)
        buffered = state_df.select("key.*", "value.*")
        windows = self._windows()
        is_supported = set(state_df.select("value.*").columns) <= {
            "count",
            "min",
            "max",
        }
        if not is_supported or [dtype for _, dtype in buffered.dtypes] != [
            dtype for _, dtype in windows.dtypes
        ]:
            raise TypeError(
                f"The state of {type(self).__name__} is not the result of its measures: {buffered.dtypes}"
            )
        return buffered.toDF(*windows.columns)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances when the batch is computed, so materialize it even on replay. It is read
        # back through the store's session, where adaptive query execution is not disabled.
        with scratch_scope():
            materialized_df = materialize(batch_df, "batch", self.store.spark)
            if not self.store.has_load(BATCH_LOAD_PREFIX, batch_id):
                with self.store.load(BATCH_LOAD_PREFIX, serial=batch_id) as txn:
                    self._sort_out(materialized_df, txn)

    def _sort_out(self, df: DataFrame, txn: Transaction) -> None:
        complete_windows, arrivals = (
            df.filter(F.col(name).isNotNull()).select(f"{name}.*")
            for name in df.columns
        )
        max_event_time_s = txn.last_serial(FEED_CLOCK)
        window_end = (time_bucket("ts", self.window_s) + 1) * self.window_s
        is_behind_watermark = is_on_time() & (
            window_end + _WATERMARK_S <= F.lit(max_event_time_s)
        )
        n_complete, n_untimely, n_behind_watermark, batch_max_s = (
            df.select("complete", "arrived.*")
            .agg(
                F.count("complete.window.end"),
                F.count_if(~is_on_time()),
                F.count_if(is_behind_watermark),
                F.max(F.when(is_on_time(), F.unix_seconds("ts"))),
            )
            .first()
        )
        if n_untimely:
            txn.append(
                SET_ASIDE_TABLE,
                arrivals.filter(~is_on_time()).withColumn("reason", F.lit("untimely")),
            )
        if n_behind_watermark:
            # A window behind the watermark is either emitted in this batch, or Spark dropped its pings as late.
            emitted_ends = complete_windows.select(
                F.unix_seconds("window.end").alias("leaving")
            ).distinct()
            dropped = arrivals.filter(is_behind_watermark).join(
                emitted_ends, window_end == F.col("leaving"), "left_anti"
            )
            if count := txn.append(
                SET_ASIDE_TABLE, dropped.withColumn("reason", F.lit("out_of_order"))
            ).count():
                logger.warning(
                    "A delivery came out of order, and %d of its pings were set aside",
                    count,
                )
        if batch_max_s is not None:
            max_event_time_s = (
                batch_max_s
                if max_event_time_s is None
                else max(max_event_time_s, batch_max_s)
            )
            self.preview(
                self._in_windows(arrivals.filter(is_on_time())), txn, max_event_time_s
            )
            txn.record(FEED_CLOCK, max_event_time_s)
        if n_complete:
            self.absorb(complete_windows, txn)


def keys_with_event_time(*columns: str) -> list[ColumnOrName]:
    """Return grouping keys that preserve the event time as `second`, since the window column replaces ts."""
    return [F.unix_seconds("ts").alias("second"), *columns]


def with_ts_restored(windowed_df: DataFrame) -> DataFrame:
    """Replace the window and second columns with ts in rows grouped by `keys_with_event_time`."""
    return windowed_df.withColumn("ts", F.timestamp_seconds("second")).drop(
        "window", "second"
    )
