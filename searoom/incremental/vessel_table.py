"""Persisted table of vessels with their most frequent name, type and IMO number and first/last seen times.

A mode cannot be updated incrementally from the previous mode alone, so counts of every value a vessel
has reported are kept in a state table. Each load reads these counts and never rescans earlier messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.feed.pings import to_pings
from searoom.operators.ranking import most_frequent
from searoom.sources.deliveries import pending_deliveries
from searoom.storage.store import Store

VESSEL_TABLE = "vessels"
DECLARATION_TABLE = "declarations"

DECLARED_FIELDS = ("vessel_name", "ship_type", "imo")


def upsert_vessels(messages: DataFrame, store: Store) -> None:
    """Upsert vessels from complete deliveries. Skips deliveries already loaded."""
    pending = pending_deliveries(messages, store)
    if pending is None:
        return
    ping_stats = to_pings(pending.messages).withColumns(
        {"pings": F.lit(1), "first_ts": F.col("ts"), "last_ts": F.col("ts")}
    )
    group_keys = ["mmsi", *DECLARED_FIELDS]
    new_stats = _merge_ping_stats(ping_stats, group_keys)
    with pending.load_into(store) as txn:
        old_stats = txn.read(DECLARATION_TABLE, like=new_stats)
        merged_stats = txn.replace(
            DECLARATION_TABLE,
            _merge_ping_stats(old_stats.unionByName(new_stats), group_keys),
        )
        txn.replace(VESSEL_TABLE, _build_vessel_records(merged_stats))


def _merge_ping_stats(ping_stats: DataFrame, keys: list[str]) -> DataFrame:
    return ping_stats.groupBy(*keys).agg(
        F.sum("pings").alias("pings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _build_vessel_records(declaration_stats: DataFrame) -> DataFrame:
    value_counts = (
        declaration_stats.unpivot(
            ["mmsi", "pings"], list(DECLARED_FIELDS), "field", "value"
        )
        .groupBy("mmsi", "field", "value")
        .agg(F.sum("pings").alias("copies"))
    )
    modes = most_frequent(value_counts, ["mmsi", "field"], "value")
    identities = (
        modes.groupBy("mmsi").pivot("field", list(DECLARED_FIELDS)).agg(F.min("value"))
    )
    return identities.join(_merge_ping_stats(declaration_stats, ["mmsi"]), "mmsi")
