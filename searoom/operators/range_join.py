"""Join points to the time windows and circles that contain them, as an equi-join on grid cells."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.clock import MICROS_PER_SECOND
from searoom.functions.columns import ColumnOrName, all_of, as_column
from searoom.functions.geo import EARTH_RADIUS_KM, to_ecef

# Added to every search distance in metres, so that rounding never drops a match on the boundary.
TOLERANCE_M = 0.001

# Maximum number of rows in a broadcast lookup table.
MAX_BROADCAST_ROWS = 100_000
# Maximum number of cell hashes to broadcast, at eight bytes each.
MAX_BROADCAST_CELLS = 10_000_000


@dataclass(frozen=True, eq=False)
class Span:
    """One dimension of a range join: a point's `position` must be between `low` and `high`, inclusive.

    `cell` is the grid cell size. It only affects performance, and should be close to a typical range length.
    """

    low: Column
    high: Column
    position: Column
    cell: Column | float

    def touched_cells(self) -> Column:
        """Return a generator column with one row per cell that the range overlaps."""
        cells = F.sequence(
            F.floor(self.low / self.cell), F.floor(self.high / self.cell)
        )
        return F.explode(F.when(self.low <= self.high, cells))


def time_span(
    centre: ColumnOrName, before_s: Column | int, after_s: Column | int, cell_s: int
) -> Span:
    """Build a span matching ts from `before_s` before `centre` to `after_s` after it, inclusive."""
    micros = F.unix_micros(centre)
    low = micros - as_column(before_s).cast("long") * MICROS_PER_SECOND
    high = micros + as_column(after_s).cast("long") * MICROS_PER_SECOND
    return Span(low, high, F.unix_micros("ts"), max(cell_s, 1) * MICROS_PER_SECOND)


def circle_spans(
    lat: str, lon: str, radius_m: Column | float, cell_m: Column | float
) -> list[Span]:
    """Build spans matching lat and lon within a circle's bounding cube. Filter by exact distance afterwards."""
    padded_radius = as_column(radius_m) + TOLERANCE_M
    limit = F.lit(EARTH_RADIUS_KM * 1000 + TOLERANCE_M)
    return [
        Span(
            F.greatest(centre - padded_radius, -limit),
            F.least(centre + padded_radius, limit),
            position,
            cell_m,
        )
        for centre, position in zip(to_ecef(lat, lon), to_ecef("lat", "lon"))
    ]


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    spans: Sequence[Span],
    keys: Sequence[str] = (),
    is_lookup: bool = False,
) -> DataFrame:
    """Join each range to the points that have the same keys and fall within all its spans.

    A range is replicated to every cell it overlaps while a point stays in one cell, so each match is
    emitted once, and the rows of a high-volume vessel or location are distributed across its cells. The
    two sides must not share column names other than the join keys. With `is_lookup`, `ranges` is
    expected to be small and is broadcast if it is.
    """
    cells = [f"_cell{index}" for index in range(len(spans))]
    for cell, span in zip(cells, spans):
        ranges = ranges.withColumn(cell, span.touched_cells())
        ranges = ranges.withColumns(
            {f"{cell}_low": span.low, f"{cell}_high": span.high}
        )
        points = points.withColumn(f"{cell}_at", span.position)
        points = points.withColumn(cell, F.floor(F.col(f"{cell}_at") / span.cell))
    in_range = all_of(
        F.col(f"{cell}_at").between(F.col(f"{cell}_low"), F.col(f"{cell}_high"))
        for cell in cells
    )
    temp_cols = [
        cell + suffix for cell in cells for suffix in ("", "_low", "_high", "_at")
    ]
    ranges = broadcast_if_small(ranges) if is_lookup else ranges
    return points.join(ranges, [*keys, *cells]).filter(in_range).drop(*temp_cols)


def semi_join_on_cells(
    ranges: DataFrame,
    points: DataFrame,
    spans: Sequence[Span],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Filter to the points that share a cell with any range, a superset of those `range_join` matches.

    Apply this directly after a scan to avoid shuffling the many points that cannot match any range.
    """
    cells = [f"_cell{index}" for index in range(len(spans))]
    for cell, span in zip(cells, spans):
        ranges = ranges.withColumn(cell, span.touched_cells())
    cast_keys = (F.col(key).cast(points.schema[key].dataType) for key in keys)
    range_hashes = ranges.select(F.xxhash64(*cast_keys, *cells).alias("_touched"))
    point_hash = F.xxhash64(
        *keys, *(F.floor(span.position / span.cell) for span in spans)
    )
    return points.join(
        broadcast_if_small(range_hashes, MAX_BROADCAST_CELLS),
        point_hash == F.col("_touched"),
        "left_semi",
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a lookup table and add a broadcast hint if it has at most `max_rows` rows."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup
