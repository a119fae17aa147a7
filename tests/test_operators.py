"""Tests comparing the distributed operators with brute-force reference results."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from searoom.operators.components import connected_components
from searoom.operators.copies import collapse_duplicates, expand_duplicates
from searoom.operators.nearest import nearest_neighbours
from searoom.operators.pair_join import SkewConfig, pairs_within
from searoom.operators.range_join import broadcast_if_small, range_join, time_span
from searoom.operators.ranking import exact_median, top_n, with_rank
from searoom.operators.sequences import with_run_number, with_previous
from searoom.session import overridden
from tests.effort import collect_job_metrics
from tests.fleet import at, great_circle_m, records, values

# One mid-latitude location where a fixed-degree grid works, plus locations where it misses pairs.
CENTRES = [(55.2, 14.2), (70.0, 10.01), (-85.0, 0.0), (0.0, 180.0), (89.999, 0.0)]

NEVER_CROWDED = SkewConfig(rows_per_cell=10**9)
ALWAYS_CROWDED = SkewConfig(rows_per_cell=0, visits_per_task=3)


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_random_points(num_points: int, vessels: int) -> list[dict]:
    rng, points = random.Random(5), []
    for point_id in range(num_points):
        lat, lon = CENTRES[point_id % len(CENTRES)]
        lon_spread = 180 if lat > 89 else 0.03
        points.append(
            {
                "point": point_id,
                "t_min": rng.randrange(2),
                "mmsi": point_id % vessels,
                "lat": min(90.0, lat + rng.uniform(-0.012, 0.012)),
                "lon": (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            }
        )
    return points


def distance_m(point_a: dict, point_b: dict) -> float:
    return great_circle_m(
        point_a["lat"], point_a["lon"], point_b["lat"], point_b["lon"]
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small inputs still use multiple shuffle partitions."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("crowding", [NEVER_CROWDED, ALWAYS_CROWDED])
def test_pair_join_finds_every_close_pair_once(spark, crowding):
    points = make_random_points(900, vessels=23)
    expected = sorted(
        (left["point"], right["point"])
        for left, right in combinations(
            sorted(points, key=lambda point: point["mmsi"]), 2
        )
        if left["t_min"] == right["t_min"]
        and left["mmsi"] < right["mmsi"]
        and distance_m(left, right) < 500
    )
    result_df = pairs_within(table(spark, points), 500, ["t_min"], crowding=crowding)
    assert len(expected) > 1000
    assert values(result_df, "point_a", "point_b") == expected


def test_pair_join_skips_same_vessel_comparisons(spark):
    # A full self-join of this single cell would take 90 billion comparisons.
    points = spark.range(300_000).select(
        F.lit(0).alias("t_min"),
        (F.col("id") == 0).cast("long").alias("mmsi"),
        (55 + F.col("id") * 1e-9).alias("lat"),
        F.lit(14.0).alias("lon"),
    )
    assert pairs_within(points, 500, ["t_min"]).count() == 299_999


def test_pair_join_distributes_skewed_vessel_pair_across_partitions(spark, uncoalesced):
    points = spark.range(2000).select(
        F.lit(0).alias("t_min"),
        (F.col("id") % 2).alias("mmsi"),
        (55 + F.col("id") * 1e-9).alias("lat"),
        F.lit(14.0).alias("lon"),
    )
    pairs = pairs_within(
        points, 500, ["t_min"], crowding=SkewConfig(visits_per_task=20)
    )
    partition_sizes = [
        size for _, size in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000**2 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_skew_handling_does_not_reshuffle_non_skewed_rows(spark):
    # Two co-located vessels report 400 times each in minute 0, and once in each remaining minute.
    points = spark.range(40_800).select(
        F.greatest(F.floor(F.col("id") / 2) - 399, F.lit(0)).alias("t_min"),
        (F.col("id") % 2).alias("mmsi"),
        (55 + F.col("id") * 1e-9).alias("lat"),
        F.lit(14.0).alias("lon"),
    )

    def count_shuffled_rows(skew_config):
        def run_join():
            assert (
                pairs_within(points, 500, ["t_min"], crowding=skew_config).count()
                == 400**2 + 20_000
            )

        return collect_job_metrics(spark, run_join).shuffled_rows

    assert count_shuffled_rows(SkewConfig()) < 1.5 * count_shuffled_rows(NEVER_CROWDED)


def test_nearest_neighbours_match_brute_force_at_any_distance(spark):
    points = make_random_points(400, vessels=400)
    points += [points[0] | {"mmsi": mmsi} for mmsi in (1000, 1001)]
    points += [
        points[0] | {"mmsi": 1002, "lat": -40.0},
        points[0] | {"mmsi": 1003, "t_min": 7},
    ]
    points += [points[0] | {"t_min": 8}, points[2] | {"t_min": 8}]
    result_df = nearest_neighbours(table(spark, points), ["t_min"])
    nearest = {(row["t_min"], row["mmsi"]): row for row in records(result_df)}
    assert len(nearest) == len(points)
    for point in points:
        row = nearest[point["t_min"], point["mmsi"]]
        distances = {
            p["mmsi"]: distance_m(point, p)
            for p in points
            if p["t_min"] == point["t_min"] and p != point
        }
        if distances:
            assert row["dist_m"] == pytest.approx(min(distances.values()), abs=1e-5)
            assert distances[row["nearest_mmsi"]] == pytest.approx(
                row["dist_m"], abs=1e-5
            )
        else:
            assert row["nearest_mmsi"] is row["dist_m"] is None
    minute = points[0]["t_min"]
    assert [nearest[minute, mmsi]["nearest_mmsi"] for mmsi in (0, 1000, 1001)] == [
        1000,
        0,
        0,
    ]


def test_lag_and_run_numbers_span_hour_boundaries_and_gaps(spark, uncoalesced):
    seconds = [0, 1, 3599, 3600, 7199, 7200, 7201, 500_000, 900_000, 900_001]
    run_start_flags = [second % 2 == 0 for second in seconds]
    df = table(
        spark,
        [
            {"key": key, "ts": at(second), "n": second}
            for key in "xy"
            for second in seconds
        ],
    )
    lagged_df = with_previous(df, ["key"], ["ts"], ["n"])
    numbered_df = with_run_number(lagged_df, ["key"], F.col("n") % 2 == 0, "run")
    expected = list(
        zip(seconds, [None, *seconds], accumulate(map(int, run_start_flags)))
    )
    assert values(numbered_df, "key", "n", "prev_n", "run") == [
        (key, *row) for key in "xy" for row in expected
    ]


def test_collapse_and_expand_duplicates_round_trip(spark):
    counts = {"a": 1, "b": 4, "c": 5, "d": 8, "e": 13}
    df = table(spark, [{"key": key} for key in Counter(counts).elements()])
    assert values(
        expand_duplicates(collapse_duplicates(df, ["key"]), block=4), "key"
    ) == values(df, "key")


def test_range_join_has_inclusive_bounds_and_no_duplicate_matches(spark):
    windows = table(
        spark, [{"key": 1, "centre": at(1000)}, {"key": 2, "centre": at(1000.5)}]
    )
    seconds = (399, 400, 401, 1600, 1601)
    points = table(
        spark,
        [{"key": key, "ts": at(s), "second": s} for key in (1, 2, 3) for s in seconds],
    )
    result_df = range_join(
        windows, points, [time_span("centre", 600, 600, cell_s=70)], ["key"]
    )
    assert values(result_df, "key", "second") == [
        (1, 400),
        (1, 401),
        (1, 1600),
        (2, 401),
        (2, 1600),
    ]


def test_only_small_lookups_are_broadcast(spark):
    lookup = spark.range(10)
    assert broadcast_if_small(lookup, max_rows=9) is lookup
    assert broadcast_if_small(lookup, max_rows=10) is not lookup


def test_ranks_are_global_across_partitions(spark, uncoalesced):
    numbers = random.Random(1).sample(range(10_000), 500)
    df = table(spark, [{"n": n} for n in numbers])
    expected = list(enumerate(sorted(numbers, reverse=True), start=1))
    assert values(with_rank(df, [F.desc("n")], "rank"), "rank", "n") == expected
    assert values(top_n(df, [F.desc("n")], 3, "rank"), "rank", "n") == expected[:3]
    assert with_rank(df.limit(0), ["n"], "rank").count() == 0


def test_exact_median_handles_odd_even_and_tied_groups(spark, uncoalesced):
    groups = {
        "one": [7.0],
        "even": [4.0, 1.0, 2.0, 9.0],
        "tied": [3.0, 3.0, 3.0, 8.0, 3.0],
    }
    df = table(
        spark,
        [{"key": key, "n": n} for key, numbers in groups.items() for n in numbers],
    )
    medians = dict(values(exact_median(df, ["key"], "n", "median"), "key", "median"))
    assert medians == {
        key: statistics.median(numbers) for key, numbers in groups.items()
    }


def test_connected_components_resolve_long_paths_per_group(spark):
    path_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [(1, *edge) for edge in pairwise(path_nodes)] + [
        (1, 900, leaf) for leaf in range(500, 520)
    ]
    edges += [(2, 101, 159), (2, 159, 101), (2, 7, 7)]
    edges_df = table(
        spark, [dict(zip(("day", "one", "other"), edge)) for edge in edges]
    )
    expected = [(1, node, 100) for node in path_nodes] + [
        (1, node, 500) for node in [*range(500, 520), 900]
    ]
    expected += [(2, 101, 101), (2, 159, 101)]
    result_df = connected_components(edges_df, "one", "other", ["day"])
    assert values(result_df, "day", "node", "component") == sorted(expected)
