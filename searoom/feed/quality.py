"""Data quality checks for missing, duplicate, late-arriving and filtered-out feed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.feed import screening
from searoom.feed.pings import with_report_time
from searoom.functions.clock import utc_day
from searoom.functions.columns import holds, literal_rows, sum_if, total
from searoom.functions.geo import distance_m, is_located
from searoom.operators.copies import collapse_duplicates
from searoom.storage.scratch import materialize


def profile_deliveries(messages: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count messages, defects by type, duplicates and vessels per delivery day."""
    defect_checks = {
        "bad_times": F.col("ts").isNull(),
        "missing_mmsi": F.col("mmsi").isNull(),
        "non_ship": ~screening.ship_mmsi(study),
        "bad_positions": ~holds(is_located()),
        "missing_names": F.col("vessel_name").isNull(),
        "late_messages": utc_day("ts") < F.col("file_day"),
    }
    metrics = {
        "messages": F.sum("copies"),
        **{
            name: sum_if(condition, "copies")
            for name, condition in defect_checks.items()
        },
        "repeats": F.sum(F.col("copies") - 1),
    }
    return (
        with_report_time(collapse_duplicates(messages, messages.columns))
        .groupBy("file_day", "mmsi")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .groupBy("file_day")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("mmsi").alias("vessels")
        )
    )


def find_duplicate_timestamps(pings: DataFrame) -> DataFrame:
    """Find (mmsi, ts) keys shared by multiple pings with valid positions, and their spatial spread."""
    ping_key = ["mmsi", "ts"]
    deduplicated = collapse_duplicates(
        pings.filter(is_located()), [*ping_key, "lat", "lon", "file_day"]
    )
    duplicate_keys = (
        deduplicated.groupBy(*ping_key)
        .agg(F.sum("copies").alias("pings"))
        .filter(F.col("pings") > 1)
    )
    duplicates = materialize(deduplicated.join(duplicate_keys, ping_key), "repeats")
    summary = duplicates.groupBy(*ping_key).agg(
        F.count_distinct("lat", "lon").alias("positions"),
        F.count_distinct("file_day").alias("deliveries"),
        F.min(F.struct("lat", "lon")).alias("lowest"),
    )
    return (
        duplicates.join(summary, ping_key)
        .groupBy(*ping_key, "pings", "positions", "deliveries")
        .agg(
            F.max(distance_m("lowest.lat", "lowest.lon", "lat", "lon")).alias(
                "spread_m"
            )
        )
        .withColumn("is_conflict", F.col("positions") > 1)
    )


def audit_rules(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per screening rule, count affected vessels and the pings that fail it, fail it first and fail only it."""
    rule_results = screening.evaluate_rules(study)
    rule_bits = {rule: 1 << index for index, rule in enumerate(rule_results)}
    failure_mask = sum(
        F.when(rule_results[rule], 0).otherwise(bit) for rule, bit in rule_bits.items()
    )
    mask_counts = collapse_duplicates(
        pings.withColumn("failures", failure_mask), ["mmsi", "failures"]
    )

    rule_rows = literal_rows(
        ["rule_no", "rule_name", "bit"],
        [
            (rule_no, rule.__name__, rule_bits[rule])
            for rule_no, rule in enumerate(rule_bits, start=1)
        ],
    )
    failure_mask = F.col("failures")
    bit = F.col("bit")
    metrics = {
        "failed": total("copies"),
        "failed_first": sum_if(failure_mask.bitwiseAND(bit - 1) == 0, "copies"),
        "failed_only": sum_if(failure_mask == bit, "copies"),
        "vessels": F.count_distinct("mmsi"),
    }
    rule_failures = mask_counts.select("*", rule_rows).filter(
        failure_mask.bitwiseAND(bit) != 0
    )
    all_rules = pings.sparkSession.range(1, numPartitions=1).select(rule_rows)
    return (
        rule_failures.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_no", "rule_name")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )


def find_heavy_transmitters(messages: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find transmitters that sent at least `min_percent` percent of a delivery's messages.

    Per-vessel counts benefit from map-side aggregation, so exact counting shuffles no more than a
    frequency sketch would, and approx_messages is exact.
    """
    message_counts = collapse_duplicates(
        messages.filter(F.col("mmsi").isNotNull()), ["file_day", "mmsi"]
    )
    daily_totals = message_counts.groupBy("file_day").agg(
        F.sum("copies").alias("day_messages")
    )
    return (
        message_counts.join(daily_totals, "file_day")
        .filter(F.col("copies") * 100 >= F.col("day_messages") * min_percent)
        .select(
            "file_day", "mmsi", "day_messages", F.col("copies").alias("approx_messages")
        )
    )
