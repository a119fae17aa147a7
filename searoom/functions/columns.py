"""Shared helpers for building column expressions."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert a value to a Column, treating a string as a column name and a number as a literal."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it can be safely negated."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings; false for null."""
    return text.isNotNull() & any_of(
        text.contains(substring) for substring in substrings
    )


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return total(F.when(condition, as_column(value)))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the mean of `value` across rows, weighted by `weight`."""
    return F.try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def literal_rows(column_names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Build a generator column for a few fixed rows, such as settings to compare. Values may be columns."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(column_names, row)))
        for row in rows
    )
    return F.inline(F.array(*structs))
