"""Tests for hull clearance against known layouts and a pure-Python polygon reference implementation."""

import cmath
import math
import random
from operator import itemgetter

import pytest

from searoom.encounters.queries import hull_clearance
from tests.comparing import run_reference_sql
from tests.fleet import ALFA, make_message, records, write_data_set


def hull(heading: int | None, *sizes: float) -> dict:
    return {
        "heading": heading,
        **dict(zip(("size_a", "size_b", "size_c", "size_d"), sizes)),
    }


def compute_clearances(
    spark, folder, layouts: list[tuple[list[dict], dict, complex]]
) -> list[float | None]:
    """Return the hull clearance for each layout.

    A layout holds A's reported hulls, B's hull, and B's antenna offset in metres as east + north * 1j.
    """
    rows = []
    for index, (hulls_a, hull_b, antenna_offset) in enumerate(layouts):
        mmsi_a, start = ALFA + 2 * index, 600 * index
        rows += [make_message(mmsi_a, start, **hull_a) for hull_a in hulls_a]
        rows += [
            make_message(
                mmsi_a + 1, start, antenna_offset.imag, antenna_offset.real, **hull_b
            )
        ]
        rows += [
            make_message(mmsi_a, start + 60),
            make_message(mmsi_a + 1, start + 60, north=480),
        ]
    result_rows = records(hull_clearance(spark, write_data_set(folder, rows)), "mmsi_a")
    return [row["clearance_m"] for row in result_rows]


def test_known_layouts(spark, tmp_path):
    base_hull = hull(0, 80, 20, 5, 15)
    cases = [
        (([base_hull], base_hull, 50), 30),
        (([base_hull], hull(180, 80, 20, 5, 15), 200j), 40),
        (([base_hull], hull(90, 100, 100, 2, 2), 30j), 0),
        (([base_hull], hull(45, 1, 1, 1, 1), 5 + 10j), 0),
        (
            (
                [
                    hull(511, 1, 1, 1, 1),
                    hull(0, 0, 1, 1, 1),
                    hull(1, 1, 1, 1, 1),
                    base_hull,
                ],
                base_hull,
                50,
            ),
            30,
        ),
        (([hull(None, 1, 1, 1, 1), hull(0, math.inf, 1, 1, 1)], base_hull, 50), None),
    ]
    actual = compute_clearances(spark, tmp_path, [layout for layout, _ in cases])
    assert actual == pytest.approx([clearance for _, clearance in cases], abs=0.01)


def hull_polygon(hull_fields: dict, antenna_offset: complex) -> list[complex]:
    bow, stern, port, starboard = (hull_fields[f"size_{suffix}"] for suffix in "abcd")
    corners = [(starboard, bow), (-port, bow), (-port, -stern), (starboard, -stern)]
    return [
        antenna_offset
        + complex(*xy) * cmath.rect(1, -math.radians(hull_fields["heading"]))
        for xy in corners
    ]


def distance_to_polygon(polygon: list[complex], point: complex) -> float:
    edge_distances, is_inside = [], True
    for start, end in zip(polygon, polygon[1:] + polygon[:1]):
        relative = (point - start) / (end - start)
        is_inside &= relative.imag >= 0
        edge_distances.append(
            abs(start + min(max(relative.real, 0), 1) * (end - start) - point)
        )
    return 0 if is_inside else min(edge_distances)


def distance_between_polygons(
    polygon_a: list[complex], polygon_b: list[complex]
) -> float:
    """Return the minimum distance from points sampled along either polygon's boundary to the other polygon."""
    return min(
        distance_to_polygon(target, start + (end - start) * step / 200)
        for source, target in ((polygon_a, polygon_b), (polygon_b, polygon_a))
        for start, end in zip(source, source[1:] + source[:1])
        for step in range(200)
    )


def test_random_layouts(spark, tmp_path):
    rng = random.Random(4)

    def make_random_hull() -> dict:
        return hull(
            rng.randrange(360),
            *(rng.uniform(2, max_size) for max_size in (120, 40, 15, 15)),
        )

    layouts = [
        ([make_random_hull()], make_random_hull(), cmath.rect(rng.uniform(1, 180), n))
        for n in range(60)
    ]
    expected = [
        distance_between_polygons(hull_polygon(hull_a, 0), hull_polygon(hull_b, offset))
        for (hull_a,), hull_b, offset in layouts
    ]
    assert 10 < expected.count(0) < 50
    assert compute_clearances(spark, tmp_path, layouts) == pytest.approx(
        expected, abs=0.01
    )


def test_encounter_clearances_match_reference(spark, small_data):
    hulls_by_ping = {}
    for ping in run_reference_sql("screened_pings", small_data).to_pylist():
        heading, *sizes = itemgetter("heading", "size_a", "size_b", "size_c", "size_d")(
            ping
        )
        if heading in range(360) and all(size and size > 0 for size in sizes):
            key = itemgetter("mmsi", "ts", "lat", "lon")(ping)
            hulls_by_ping.setdefault(key, []).append((heading, *sizes))

    expected = {}
    for row in run_reference_sql("closest_moment", small_data).to_pylist():
        ping_keys = (
            tuple(row[f"{name}_{side}"] for name in ("mmsi", "ts", "lat", "lon"))
            for side in "ab"
        )
        hulls_a, hulls_b = map(hulls_by_ping.get, ping_keys)
        east = (row["lon_b"] - row["lon_a"]) * math.cos(math.radians(row["mid_lat"]))
        antenna_offset = complex(east, row["lat_b"] - row["lat_a"]) * 111_195.08
        clearance = (
            hulls_a
            and hulls_b
            and distance_between_polygons(
                hull_polygon(hull(*min(hulls_a)), 0),
                hull_polygon(hull(*min(hulls_b)), antenna_offset),
            )
        )
        expected[row["mmsi_a"], row["mmsi_b"]] = clearance
    actual = {
        (r["mmsi_a"], r["mmsi_b"]): r["clearance_m"]
        for r in records(hull_clearance(spark, small_data))
    }
    assert actual == pytest.approx(expected, abs=1e-6)
