"""Apply Python functions to sorted groups, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 5000


def map_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[tuple, Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Call `func(key, batches)` for each group, with its rows sorted by `order`.

    Unlike applyInArrow, this guarantees row order. Spark does the sorting, so a group never has to
    fit in memory. Keys must be non-null integers.
    """

    def process_partition(batches: Batches) -> Batches:
        groups = groupby(_split_batches_by_key(batches, keys), key=itemgetter(0))
        results = (
            func(key, map(itemgetter(1), keyed_batches))
            for key, keyed_batches in groups
        )
        return _coalesce_batches(chain.from_iterable(results))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def _split_batches_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(key_values[start].tolist()), batch.slice(start, end - start)


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small result batches, since every batch costs a transfer to the JVM."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= _ROWS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if pending:
        yield pa.concat_batches(pending)
