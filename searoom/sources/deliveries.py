"""Incremental loading of deliveries. A delivery is the messages from one day's files, keyed by file_day."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DayRange
from searoom.storage.store import Transaction, Store


@dataclass(frozen=True)
class PendingDeliveries:
    """Messages from deliveries not yet loaded into a store, with message counts keyed by load ID."""

    messages: DataFrame
    sizes: dict[str, int]

    @contextmanager
    def load_into(self, store: Store) -> Iterator[Transaction]:
        """Open a transaction that records these deliveries and their message counts on commit."""
        with store.load() as txn:
            yield txn
            for load_id, count in self.sizes.items():
                txn.record(load_id, count)


def delivered_in(days: DayRange) -> Column:
    """Return a predicate for messages whose file_day is within the date range."""
    return day_in("file_day", days)


def day_in(column: str, days: DayRange) -> Column:
    """Return a predicate that checks whether a date column is within the range, inclusive."""
    first, last = (
        F.lit(day.isoformat()).cast("date") for day in (days.first, days.last)
    )
    return F.col(column).between(first, last)


def delivery_days(messages: DataFrame) -> list[date]:
    """Return the distinct delivery days in ascending order."""
    return sorted(
        row.file_day for row in messages.select("file_day").distinct().collect()
    )


def pending_deliveries(messages: DataFrame, store: Store) -> PendingDeliveries | None:
    """Return the deliveries not yet loaded, or None if no load is needed. Expects complete deliveries.

    A new store always needs a load, even an empty one, to create its tables. Raises ValueError if a day
    is redelivered with a different message count, since the difference could never be ingested.
    """
    snapshot, new_counts = store.snapshot(), {}
    for day, count in messages.groupBy("file_day").count().collect():
        loaded_count = snapshot.last_serial(f"delivery {day}")
        if loaded_count is None:
            new_counts[day] = count
        elif loaded_count != count:
            raise ValueError(
                f"The delivery of {day} was loaded with {loaded_count} messages, and now has {count}"
            )
    if not new_counts and snapshot.version > 0:
        return None
    counts_by_load_id = {f"delivery {day}": count for day, count in new_counts.items()}
    return PendingDeliveries(
        messages.filter(F.col("file_day").isin(list(new_counts))), counts_by_load_id
    )
