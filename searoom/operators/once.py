"""Evaluate expensive column expressions only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace columns, such as parsed text and distances, and block predicate pushdown on them.

    Spark pushes a filter through an ordinary projection by inlining the column's full expression at
    every reference. It cannot do so through a generator, so the values are passed through a
    single-element one. Filters on the other columns are still pushed down to the scan.
    """
    computed = df.withColumns(columns)
    passthrough_cols = [name for name in df.columns if name not in columns]
    return computed.select(*passthrough_cols, F.inline(F.array(F.struct(*columns))))
