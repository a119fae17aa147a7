"""A small synthetic data set of edge cases, much of it deliberately corrupted.

It covers key skew (one vessel sends a third of all rows), a message duplicated hundreds of times, a crowded harbour,
encounters across midnight, the date line and the pole, late and early deliveries, and invalid values.
"""

import math
import random
from collections import defaultdict
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tests.fleet import HEADER, at, csv_line, make_message, write_data_set

FERRY = 220_000_000
MIDNIGHT = 22 * 3600

_INVALID_FIELD_OVERRIDES = (
    {"mmsi": None},
    {"ts_text": None},
    {"ts_text": "31/02/2021 00:00:00"},
    {"ts_text": "13/12/2021 24:00:00"},
    {"ts_text": " 3/12/2021 02:00:00"},
    {"ts_text": "31/12/1969 23:59:30"},
    {"lat": None},
    {"lat": math.nan},
    {"lon": math.inf},
    {"lat": 91.0, "lon": 181.0},
    {"lat": 0.0, "lon": 0.0},
    {"lat": 55.5},
    {"lat": 54.9},
    {"lat": 56.4},
    {"sog": None},
    {"sog": math.nan},
    {"sog": math.inf},
    {"sog": 102.3},
    {"sog": 0.2},
    {"cog": math.nan},
    {"mobile_type": None},
    {"nav_status": None},
    {"nav_status": "Moored"},
    {"vessel_name": None, "ship_type": None},
    {"vessel_name": ""},
    {"vessel_name": "ÆRØ, II"},
    {"ship_type": "HSC"},
)

_VESSEL_VARIANTS = (
    *[{}] * 6,
    {"ship_type": "Tanker"},
    {"vessel_name": None, "ship_type": None},
    {"ship_type": "Tug"},
    {"vessel_name": "Harbourpilot 3"},
    {"mobile_type": "Class B"},
    {"sog": 1.0},
)


def make_edge_case_messages(seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        make_message(
            FERRY, second, north=(second - MIDNIGHT) * 0.8 + rng.random(), cog=0.0
        )
        for second in range(MIDNIGHT - 1500, MIDNIGHT + 1500, 2)
        for _ in range(rng.choice((1, 1, 2)))
    ]
    rows += [rows[len(rows) // 2]] * 300
    for index in range(30):
        mmsi = 111_000_001 if index == 29 else 219_999_990 + index * 3
        for start in (
            MIDNIGHT - 900,
            rng.choice((-13, -1, 1, 9, 18)) * 86400 + MIDNIGHT - 600,
        ):
            rows += _make_transit_messages(
                rng, mmsi, start, _VESSEL_VARIANTS[index % len(_VESSEL_VARIANTS)]
            )
    rows += (
        _make_moored_messages(rng)
        + _make_remote_area_messages(rng)
        + _make_shared_id_messages()
    )
    rows = [
        row | rng.choice(_INVALID_FIELD_OVERRIDES) if rng.random() < 0.08 else row
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 15)
    delays = rng.choices((0, 1, 2, 9, -1), (90, 6, 2, 1, 1), k=len(rows))
    rows = [
        row | {"file_day": row["file_day"] + timedelta(days)}
        for row, days in zip(rows, delays)
    ]
    rng.shuffle(rows)
    return rows


def write_edge_case_data_set(folder: Path) -> str:
    rows = make_edge_case_messages()
    requests = [
        (FERRY, at(MIDNIGHT + 0.5), None),
        (FERRY, at(MIDNIGHT + 0.5), None),
        (FERRY, at(MIDNIGHT), 0),
        (FERRY, at(MIDNIGHT), -5),
        (FERRY, None, 10),
        (None, at(MIDNIGHT), 10),
        (219_999_990, at(0), 2**31 - 1),
        (7, at(0), 10),
    ]
    areas = [
        (1, "baltic", 55.225, 14.245, 50.0),
        (2, None, 55.2, 14.2, 0.6),
        (3, "pacific", -18.4, 179.999, 12.0),
        (4, "arctic", 89.9, 0.0, 30.0),
        (5, "nowhere", 10.0, 10.0, 0.0),
        (6, "baltic", 0.0, 0.0, 20000.0),
    ]
    rules = [
        (None, "ship_type", "tug"),
        ("baltic", "vessel_name", "PILOT [0-9]$"),
        ("baltic", "vessel_name", "PILOT [0-9]$"),
        ("pacific", "vessel_name", "1$"),
        ("baltic", "vessel_name", "(unclosed"),
        ("baltic", "vessel_name", None),
        (None, "callsign", "."),
        (None, None, "."),
    ]
    limits = [
        ("HSC", 65.0),
        ("HSC", 9000.0),
        ("Cargo", 12.0),
        ("Cargo", math.inf),
        ("Tanker", None),
    ]
    return write_data_set(
        folder,
        rows,
        track_requests=_table(
            "request_id mmsi centre_ts window_minutes", _with_row_numbers(requests)
        ),
        encounter_reviews=_make_reviews(make_edge_case_messages()),
        study_areas=_table("area_id sea_region centre_lat centre_lon radius_nm", areas),
        exclusion_rules=_table(
            "rule_id sea_region applies_to match_regex", _with_row_numbers(rules)
        ),
        speed_limits=_table("ship_type max_knots", limits),
        ais_csv_lines=_table("file_name line_no line_text", _to_csv_lines(rows[:400])),
    )


def _make_transit_messages(
    rng: random.Random, mmsi: int, start: int, overrides: dict
) -> list[dict]:
    """Generate a straight 30-minute track through the harbour mouth, with reporting gaps."""
    course = rng.uniform(0, 360)
    speed = rng.uniform(1, 6)
    north = rng.uniform(-400, 400)
    east = rng.uniform(-400, 400)
    sizes = {f"size_{suffix}": rng.uniform(3, 90) for suffix in "abcd"}
    rows, second = [], 0
    while (
        second := second + rng.choice((0, 5, 11, 23, 23, 40, 40, 60, 60, 60, 301))
    ) < 1800:
        offset_m = (second - 900) * speed
        position = {
            "north": north + offset_m * math.cos(math.radians(course)) + rng.random(),
            "east": east + offset_m * math.sin(math.radians(course)),
        }
        fields = (
            {"sog": round(speed * 1.944, 1), "cog": course, "heading": int(course)}
            | sizes
            | overrides
        )
        rows.append(make_message(mmsi, start + second, **position, **fields))
    return rows


def _make_moored_messages(rng: random.Random) -> list[dict]:
    """Generate messages for a diagonal line of vessels that remain stationary for hours."""
    rows = []
    for vessel_index in range(9):
        second = MIDNIGHT - 9000
        for _ in range(25):
            second += rng.choice((200, 600, 600, 900, 1800, 1801))
            position = {
                "lat": 55.305 + 0.01 * (vessel_index + vessel_index // 6),
                "lon": 14.305 - 0.01 * vessel_index,
            }
            rows.append(
                make_message(230_000_000 + vessel_index, second, sog=0.1, **position)
            )
    return rows


def _make_remote_area_messages(rng: random.Random) -> list[dict]:
    rows = []
    for second in range(0, 300, 20):
        jitter = rng.uniform(0, 1e-4)
        positions = [
            (-18.4, 179.9995 - jitter),
            (-18.4 + jitter, -179.999),
            (89.999, 10 + jitter),
            (89.999, -160),
        ]
        for vessel_index, (lat, lon) in enumerate(positions):
            rows.append(
                make_message(
                    240_000_000 + vessel_index,
                    second + vessel_index,
                    lat=lat,
                    lon=float(lon),
                )
            )
    return rows


def _make_shared_id_messages() -> list[dict]:
    return [
        make_message(
            250_000_000,
            second + 7 * vessel_index,
            second * 4,
            9000 + 20000 * vessel_index,
            vessel_name=f"TWIN {vessel_index}",
        )
        for second in range(0, 5400, 60)
        for vessel_index in (0, 1)
    ]


def _to_csv_lines(rows: list[dict]) -> list[tuple]:
    corruptions = (
        {},
        {},
        {},
        {"mmsi": 2**31},
        {"mmsi": "5.0"},
        {"lat": "N/A"},
        {"lon": "14,2"},
        {"sog": "9f"},
    )
    finite_rows = [
        row
        for row in rows
        if all(math.isfinite(v) for v in row.values() if type(v) is float)
    ]
    csv_lines = [
        csv_line(row | corruptions[index % len(corruptions)])
        for index, row in enumerate(finite_rows)
    ]
    csv_lines += [
        "",
        "   ",
        HEADER,
        "-- receiver restarted --",
        "a;b;c",
        ",,,",
        csv_lines[0] + ",extra",
    ]
    files = {
        "ais-2021-12-13 a+b.csv": [HEADER, *csv_lines],
        "no-header.csv": csv_lines[:9],
        "bare.csv": [HEADER],
    }
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def _with_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def _table(columns: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])


def _make_reviews(rows: list[dict]) -> pa.Table:
    """Generate reviews of vessel pairs reporting in the same minute, including duplicates and wrong timestamps."""
    rng = random.Random(2)
    mmsis_by_minute = defaultdict(set)
    for row in rows:
        with suppress(TypeError, ValueError):
            mmsis_by_minute[
                datetime.strptime(row["ts_text"][:-3], "%d/%m/%Y %H:%M").replace(
                    tzinfo=UTC
                )
            ].add(row["mmsi"] or 0)
    reviews = []
    for minute in rng.choices(
        list(mmsis_by_minute),
        [len(mmsis) ** 2 for mmsis in mmsis_by_minute.values()],
        k=400,
    ):
        mmsi_1, mmsi_2 = rng.choices(sorted(mmsis_by_minute[minute]), k=2)
        event_ts = minute + timedelta(seconds=rng.choice([0, 0, 0, 600, -900, 90_000]))
        verdict = rng.choice(["passing", "collision", None])
        reviews.append(
            {
                "mmsi_1": mmsi_1,
                "mmsi_2": mmsi_2,
                "event_ts": event_ts,
                "verdict": verdict,
            }
        )
    return pa.Table.from_pylist(
        [review | {"review_id": n} for n, review in enumerate(reviews + reviews[:9])]
    )
