"""Test multi-variant detection on synthetic tracks."""

import random

import pytest
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY
from searoom.encounters.pairs import SUMMARY_COLUMNS
from searoom.feed.pings import to_pings
from searoom.operators import sizing
from searoom.plans.detection import Detection
from searoom.plans.variants import Variant, _build_shared_tracks, pairs_by_variant
from tests.fleet import (
    ALFA,
    BRAVO,
    CHARLIE,
    make_encounter,
    make_message,
    messages,
    values,
)


def test_shared_tracks_do_not_duplicate_pings_per_variant(spark):
    pings = to_pings(
        messages(
            spark,
            [make_message(ALFA, 600 * n, north=n, sog=float(n)) for n in range(20)],
        )
    )
    variants = [Variant(F.col("sog") != n) for n in range(6)]
    assert _build_shared_tracks(pings, variants, DEFAULT_STUDY).count() == 20


def test_each_variant_matches_standalone_detection_across_hour_boundaries(spark):
    rng = random.Random(2)
    rows = [
        make_message(
            mmsi,
            3600 * hour + rng.randrange(-90, 90),
            rng.choice([0, 90, 900]),
            sog=rng.randrange(4),
        )
        for mmsi in (ALFA, BRAVO, CHARLIE)
        for hour in range(12)
        for _ in range(8)
    ]
    pings = to_pings(messages(spark, rows + rows[::5]))
    sog = F.col("sog")
    variants = [Variant(sog != 0), Variant(sog < 2), Variant(sog >= 0)]
    actual = values(
        pairs_by_variant(pings, variants, DEFAULT_STUDY),
        "variant",
        *SUMMARY_COLUMNS,
        "frames"
    )
    expected = [
        pytest.approx((variant_index, *row), rel=0, abs=1e-9)
        for variant_index, variant in enumerate(variants)
        for row in values(
            Detection(pings.filter(variant.admits)).pairs, *SUMMARY_COLUMNS, "frames"
        )
    ]
    assert len(expected) == 9 and actual == expected


def test_pair_minutes_are_repartitioned_by_row_count_before_variant_expansion(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40)
    rows = [
        row
        for n in range(60)
        for row in make_encounter(ALFA + 2 * n, BRAVO + 2 * n, 40, start=600 * n)
    ]
    summary_df = pairs_by_variant(
        to_pings(messages(spark, rows)), [Variant(F.lit(True))] * 4, DEFAULT_STUDY
    )
    partition_sizes = [
        size for _, size in summary_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 240 and max(partition_sizes) <= 40
