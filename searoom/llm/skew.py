"""Join helpers for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.functions.columns import ColumnOrName
from searoom.storage.scratch import fits_broadcast, materialize


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table that has one row per join key. Null keys never match.

    The table is materialized eagerly, and broadcast if its measured size is within the session's threshold.
    Otherwise `df` is salted by `salt_by`, and each lookup row is replicated only to the salts that occur
    for its key. This spreads a hot key across all tasks, while a rare key needs only a single copy.
    """
    lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    )
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
