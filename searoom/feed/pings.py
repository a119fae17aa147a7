"""Pings: messages that have an MMSI and a valid timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.clock import parse_report_time
from searoom.functions.columns import finite_or_null
from searoom.operators.once import with_columns_no_pushdown

PING_COLUMNS = (
    "ts",
    "mmsi",
    "lat",
    "lon",
    "nav_status",
    "sog",
    "mobile_type",
    "vessel_name",
    "ship_type",
    "imo",
)


def with_report_time(messages: DataFrame) -> DataFrame:
    """Add ts, the UTC report timestamp, which is null where ts_text cannot be parsed."""
    return with_columns_no_pushdown(messages, {"ts": parse_report_time("ts_text")})


def to_pings(messages: DataFrame) -> DataFrame:
    """Keep messages with an MMSI and a valid timestamp, and null out non-finite positions and speeds.

    All other columns pass through; Spark prunes those that a job does not use.
    """
    parsed = with_report_time(messages.filter(F.col("mmsi").isNotNull())).drop(
        "ts_text"
    )
    return parsed.filter(F.col("ts").isNotNull()).withColumns(finite_numeric_columns())


def finite_numeric_columns() -> dict[str, Column]:
    """Return the position and speed columns with NaN and infinity replaced by null."""
    return {name: finite_or_null(name) for name in ("lat", "lon", "sog")}
