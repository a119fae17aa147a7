"""Represent duplicate rows as a single row with a count.

Receivers emit duplicate messages, and a stuck receiver can repeat one indefinitely. Jobs therefore
collapse duplicates into a `copies` column before their first shuffle, use it as a weight, and expand
the rows again only for output.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of copies that a task generates from a single row.
COPIES_PER_BLOCK = 50_000


def collapse_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of `columns`, with its row count in `copies`."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def expand_duplicates(
    df: DataFrame, known_bound: float = math.inf, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row `copies` times.

    Rows with more than `block` copies are first split into blocks and repartitioned, which takes a second
    pass over the input. That pass is skipped if `known_bound`, an upper bound on `copies`, is at most `block`.
    """
    copies = F.col("copies")
    if known_bound > block:
        skewed_blocks = (
            df.filter(copies > block)
            .withColumn(
                "copies", F.explode(F.sequence(copies, F.lit(1), F.lit(-block)))
            )
            .withColumn("copies", F.least(copies, F.lit(block)))
            .repartition(df.sparkSession.sparkContext.defaultParallelism)
        )
        df = df.filter(copies <= block).unionByName(skewed_blocks)
    return df.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    ).drop("copies")
