"""Size shuffle partitions by row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions to sort or group `n_rows` rows in bounded memory.

    Spark sizes tasks by compressed input bytes, which produces oversized partitions when rows
    compress well or fan out downstream. Each key must have few rows.
    """
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(n_partitions, *keys)
