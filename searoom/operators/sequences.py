"""Lags and running counts over time series, without sending a whole series to one task.

A window partitioned only by vessel would sort all rows of the busiest transmitter in one task. Instead,
each series is split into hourly chunks that are processed independently, and at most two rows per chunk
are shuffled again to handle the boundaries. The results are identical to those of a per-vessel window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.functions.clock import SECONDS_PER_HOUR, time_bucket
from searoom.functions.columns import ColumnOrName
from searoom.operators.sizing import repartition_by_row_count
from searoom.storage.scratch import materialize


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    piece: Column | None = None,
) -> DataFrame:
    """Add prev_<column> with the value from the preceding row with the same keys, or null for the first row.

    `order` must be unique within a series. `piece` splits the series into chunks that must be
    contiguous in that order, and defaults to the hourly bucket of ts.
    """
    flagged = lag_within_chunks(df, keys, order, columns, piece)
    first_rows = lag_across_chunks(flagged, keys, order, columns)
    return (
        flagged.filter(~F.col("_opens"))
        .unionByName(first_rows)
        .drop("_opens", "_closes")
    )


def lag_within_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    piece: Column | None = None,
) -> DataFrame:
    """Lag within each chunk and flag its first (`_opens`) and last (`_closes`) row. Step 1 of `with_previous`."""
    chunk_window = Window.partitionBy(*keys, "_piece").orderBy(*order)
    return df.withColumn(
        "_piece", time_bucket("ts", SECONDS_PER_HOUR) if piece is None else piece
    ).select(
        *df.columns,
        *(F.lag(name).over(chunk_window).alias(f"prev_{name}") for name in columns),
        F.lag("_piece").over(chunk_window).isNull().alias("_opens"),
        F.lead("_piece").over(chunk_window).isNull().alias("_closes"),
    )


def lag_across_chunks(
    flagged: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Return each chunk's first row, with lags from the previous chunk's last row. Step 2 of `with_previous`."""
    series_window = Window.partitionBy(*keys).orderBy(*order)
    return (
        flagged.filter(F.col("_opens") | F.col("_closes"))
        .withColumns(
            {f"prev_{name}": F.lag(name).over(series_window) for name in columns}
        )
        .filter("_opens")
    )


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    is_run_start: Column,
    output_col: str,
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Add a run number, the cumulative count of run starts up to each row. `order` must begin with ts."""
    hour_key = [*keys, "_hour"]
    flagged = df.withColumns(
        {
            "_hour": time_bucket("ts", SECONDS_PER_HOUR),
            "_starts": is_run_start.cast("long"),
        }
    )
    flagged = materialize(flagged, "runs")
    series_window = Window.partitionBy(*keys).orderBy("_hour")
    offsets = (
        flagged.groupBy(*hour_key)
        .agg(F.sum("_starts").alias("_starts"))
        .select(
            *hour_key,
            (F.sum("_starts").over(series_window) - F.col("_starts")).alias("_earlier"),
        )
    )
    running_count = F.sum("_starts").over(Window.partitionBy(*hour_key).orderBy(*order))
    counted = repartition_by_row_count(flagged, hour_key, flagged.count()).withColumn(
        "_in_hour", running_count
    )
    return counted.join(offsets, hour_key).select(
        *df.columns, (F.col("_earlier") + F.col("_in_hour")).alias(output_col)
    )
