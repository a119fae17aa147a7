"""Tests for vessel name history on synthetic data."""

from pyspark.sql import functions as F

from searoom.feed.identity import build_name_history
from searoom.operators import sizing
from searoom.operators.sequences import with_run_number
from tests.fleet import values


def make_pings_with_alternating_names(spark):
    return spark.range(6000).select(
        F.lit(1).alias("mmsi"),
        F.timestamp_seconds(F.col("id") * 60).alias("ts"),
        (F.floor(F.col("id") / 1000) % 2).cast("string").alias("vessel_name"),
    )


def test_run_numbering_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    pings = make_pings_with_alternating_names(spark)
    numbered_df = with_run_number(pings, ["mmsi"], F.lit(True), "run")
    partition_sizes = [
        size
        for _, size in numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("run"))
        .collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 600
    history = values(
        build_name_history(pings), "version_no", "vessel_name", "seconds_heard"
    )
    assert history == [(n + 1, str(n % 2), 1000) for n in range(6)]
