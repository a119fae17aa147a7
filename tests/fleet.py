"""Test data builders. All vessels, names and positions in the tests are synthetic."""

import io
import math
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from searoom.sources.schema import MESSAGE_SCHEMA, RECORD_FIELDS

START = datetime(2021, 12, 13, 2, 0, tzinfo=UTC)
LAT, LON = 55.2, 14.2
ALFA, BRAVO, CHARLIE, DELTA = range(219_000_001, 219_000_005)

METRES_PER_DEGREE = math.radians(6_371_008.8)
HEADER = ",".join(RECORD_FIELDS)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START."""
    return START + timedelta(seconds=seconds)


def make_message(
    mmsi: int | None, seconds: int = 0, north: float = 0, east: float = 0, **fields
) -> dict:
    """Build a valid AIS message at an offset in metres from (LAT, LON). `fields` overrides the defaults."""
    return {
        "ts_text": at(seconds).strftime("%d/%m/%Y %H:%M:%S"),
        "mobile_type": "Class A",
        "mmsi": mmsi,
        "lat": LAT + north / METRES_PER_DEGREE,
        "lon": LON + east / METRES_PER_DEGREE / math.cos(math.radians(LAT)),
        "nav_status": "Under way using engine",
        "sog": 10.0,
        "vessel_name": f"VESSEL {mmsi}",
        "ship_type": "Cargo",
        "file_day": at(seconds).date(),
    } | fields


def make_encounter(
    one: int, other: int, metres: float, minutes: int = 3, start: int = 0, **fields
) -> list:
    """Build per-minute messages for two vessels a fixed distance apart. `other` reports one second later."""
    return [
        make_message(
            mmsi,
            start + 60 * minute + index,
            north=100 * minute + index * metres,
            **fields,
        )
        for minute in range(minutes)
        for index, mmsi in enumerate((one, other))
    ]


def message_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(MESSAGE_SCHEMA))


def messages(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(message_table(rows))


def write_data_set(directory: Path, rows: Iterable[dict], **tables: pa.Table) -> str:
    directory.mkdir(exist_ok=True)
    for name, table in {"ais_messages": message_table(rows), **tables}.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def csv_line(row: dict) -> str:
    cells = ("" if row.get(name) is None else str(row[name]) for name in RECORD_FIELDS)
    return ",".join(f'"{cell}"' if "," in cell else cell for cell in cells)


def csv_text(rows: Iterable[dict]) -> str:
    return "".join(f"{line}\n" for line in [HEADER, *map(csv_line, rows)])


def zip_bytes(
    members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row.values()) for row in records(df.select(*columns), *columns)]


def great_circle_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute the great-circle distance in metres from the chord length, independently of the library's formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, ...]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2,
            )
        )
    )
