"""UTC time arithmetic.

All functions operate on Unix epoch time, so results are independent of the session and system
time zones.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from searoom.functions.columns import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Timestamp format used by the feed.
REPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def parse_report_time(text: ColumnOrName) -> Column:
    """Parse a report timestamp as UTC, returning null for other formats and invalid dates."""
    text = as_column(text)
    # The parser alone would also accept signed years and the year 0.
    has_valid_year = (F.length(text) == len(REPORT_TIME_FORMAT)) & ~text.contains(
        "/0000"
    )
    utc_ts = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(REPORT_TIME_FORMAT + "X")
    )
    return F.when(has_valid_year, utc_ts)


def day_start(day: date) -> Column:
    """Return midnight UTC at the start of the given day."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * SECONDS_PER_DAY))


def time_bucket(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def clock_minute(ts: ColumnOrName) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return time_bucket(ts, SECONDS_PER_MINUTE)


def minute_start(epoch_minute: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch minute."""
    return F.timestamp_seconds(as_column(epoch_minute) * SECONDS_PER_MINUTE)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return end minus start in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(ts: ColumnOrName, seconds: ColumnOrName | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + as_column(seconds).cast("long") * MICROS_PER_SECOND
    )


def time_midpoint(ts1: ColumnOrName, ts2: ColumnOrName) -> Column:
    """Return the midpoint of two timestamps, preserving fractional seconds."""
    return F.timestamp_micros(F.shiftright(F.unix_micros(ts1) + F.unix_micros(ts2), 1))


def format_utc(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, with six decimals only for fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    text = F.timestamp_add("microsecond", F.unix_micros(ts), epoch).cast("string")
    with_decimals = F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    return F.when(F.unix_micros(ts) % MICROS_PER_SECOND == 0, text).otherwise(
        with_decimals
    )
