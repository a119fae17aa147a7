"""Ranks, top-N rows, medians and modes over data that may be too large for one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searoom.functions.columns import ColumnOrName
from searoom.storage.scratch import materialize

# Number of low bits in monotonically_increasing_id that hold the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_rank(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number in the given order, starting at 1.

    The rows are sorted in parallel and materialized, which keeps partition boundaries stable even if
    tasks are retried. Only one count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "ranked")
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col(output_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    first_ranks = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    return sorted_df.withColumn(
        output_col, F.lit(list(first_ranks))[partition_id] + row_offset
    )


def top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows, numbered from 1. Each task sends only its local top `n` to one final task."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_col, F.monotonically_increasing_id() + 1)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    For small `n`, Spark applies the limit in each task before the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
    return top_rows.withColumn(output_col, F.col(output_col).cast("long"))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group using a parallel sort. Keys and values must not be null."""
    ranked = with_rank(df.select(*keys, value_col), [*keys, value_col], "_rank")
    rank_bounds_sum = F.min("_rank") + F.max("_rank")
    median_ranks = (
        ranked.groupBy(*keys)
        .agg(
            F.array(
                F.shiftright(rank_bounds_sum, 1), F.shiftright(rank_bounds_sum + 1, 1)
            ).alias("_middle")
        )
        .select(F.explode("_middle").alias("_rank"))
    )
    return (
        ranked.join(median_ranks, "_rank", "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )


def most_frequent(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the non-null value with the most `copies` per group, breaking ties by lowest value.

    The input must have one row per group and value. The result also includes the mode's `copies` and
    the number of distinct values as `variants`. An all-null group gets a null value and zero counts.
    """
    is_not_null = F.col(value_col).isNotNull()
    mode = F.min(
        F.when(is_not_null, F.struct(F.negative("copies").alias("deficit"), value_col))
    )
    return counts.groupBy(*keys).agg(
        mode[value_col].alias(value_col),
        F.coalesce(-mode["deficit"], F.lit(0)).alias("copies"),
        F.count(value_col).alias("variants"),
    )
