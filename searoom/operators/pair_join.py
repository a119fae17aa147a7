"""Proximity self-join that pairs nearby rows of different vessels.

Space is partitioned into grid cells. Each row is assigned to its home cell and, if it is within reach
of an upper boundary, replicated to the cells beyond it. Two rows within reach then share at least one
cell. They are paired only in the lowest shared cell, so no pair is missed and no deduplication is needed.

This direct join compares all rows in a cell with each other, which is cheap for sparse cells. Skewed
cells are joined on *visits* instead: one row per vessel and cell, holding the bounding box of its rows.
The rows are joined back only to nearby pairs of visits, so a vessel's rows are never compared with each
other, however often it reports. Cells with many vessels and visits with many rows are salted across
several tasks. Both strategies find all pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.columns import ColumnOrName, all_of
from searoom.functions.geo import distance_m, to_ecef
from searoom.operators.once import with_columns_no_pushdown
from searoom.operators.range_join import (
    MAX_BROADCAST_CELLS,
    TOLERANCE_M,
    broadcast_if_small,
)
from searoom.storage.scratch import materialize

# A cell size of four times the reach gives a replication factor of about two.
_CELL_PER_REACH = 4

# Fraction of rows sampled to choose the join strategy. It never affects the result.
_SAMPLE_FRACTION = 1 / 16

# Limits on the broadcast list of salted cells and on the salt buckets per cell. A cell that does not
# fit in the list is joined unsalted, and holds less than a hundred-thousandth of all visits.
_MAX_SALTED_CELLS = 100_000
_MAX_SALT_BUCKETS = 4096


@dataclass(frozen=True, eq=False)
class Axis:
    """A coordinate on which paired rows differ by at most `reach`, with its grid cell size."""

    position: Column
    reach: float
    cell: float


@dataclass(frozen=True)
class SkewConfig:
    """Skew thresholds: rows above which a cell is skewed, and a cell's visits or a visit's rows per task."""

    rows_per_cell: int = 400
    visits_per_task: int = 500
    # Whether any cell is skewed, if already known. If None, the join detects skew by sampling.
    is_crowded: bool | None = None


def spatial_axes(reach_m: float) -> list[Axis]:
    """Return the ECEF axes for matching positions (lat, lon) within `reach_m` of each other."""
    return [
        Axis(position, reach_m + TOLERANCE_M, reach_m * _CELL_PER_REACH)
        for position in to_ecef("lat", "lon")
    ]


def estimate_skew(points: DataFrame, limit_m: float, keys: Sequence[str]) -> SkewConfig:
    """Estimate skew once, for reuse across joins of these points or subsets of them."""
    grid = _GridColumns(spatial_axes(limit_m), keys)
    return SkewConfig(
        is_crowded=_has_skewed_cell(grid.place(points), grid, SkewConfig())
    )


def pairs_within(
    points: DataFrame,
    limit_m: float,
    keys: Sequence[str],
    further_axes: Sequence[Axis] = (),
    crowding: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Return the `nearby_pairs` that are strictly less than `limit_m` apart, with their dist_m."""
    pairs = nearby_pairs(
        points, [*further_axes, *spatial_axes(limit_m)], keys, crowding
    )
    with_distance = with_columns_no_pushdown(
        pairs, {"dist_m": distance_m("lat_a", "lon_a", "lat_b", "lon_b")}
    )
    return with_distance.filter(F.col("dist_m") < limit_m)


def nearby_pairs(
    points: DataFrame,
    axes: Sequence[Axis],
    keys: Sequence[str],
    crowding: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Return all row pairs with equal keys and mmsi_a < mmsi_b that are within reach on all axes.

    The result contains the keys, plus the other columns of both rows suffixed with _a and _b. The
    input is read several times, so it should be a stored or materialized table.
    """
    grid = _GridColumns(axes, keys)
    indexed = grid.place(points)
    if _has_skewed_cell(indexed, grid, crowding):
        pairs = _pair_with_skew_handling(indexed, grid, crowding)
    else:
        replicated = grid.spread(indexed, grid.positions, grid.positions)
        pairs = _join_on_cell(replicated, replicated, grid.cell_key)
    paired_columns = [
        f"{name}_{side}" for name in points.columns if name not in keys for side in "ab"
    ]
    is_nearby = grid.within_reach(grid.positions, grid.positions)
    return pairs.filter(is_nearby).select(*keys, *paired_columns)


def with_side_suffix(
    df: DataFrame, side: str, shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Suffix all columns except `shared_cols` with the join side, "a" or "b"."""
    return df.toDF(
        *(name if name in shared_cols else f"{name}_{side}" for name in df.columns)
    )


class _GridColumns:
    """Temporary columns for a grid join, one of each kind per axis."""

    def __init__(self, axes: Sequence[Axis], keys: Sequence[str]) -> None:
        self.axes, self.keys = axes, list(keys)
        self.positions, self.homes, self.cells = map(self.names, ("at", "home", "cell"))
        self.cell_key = [*keys, *self.cells]

    def names(self, prefix: str) -> list[str]:
        return [f"_{prefix}{index}" for index in range(len(self.axes))]

    def place(self, points: DataFrame) -> DataFrame:
        """Add each row's coordinates and its home cell, the cell that contains it."""
        with_coords = points.withColumns(
            {name: axis.position for name, axis in zip(self.positions, self.axes)}
        )
        axis_cols = zip(self.homes, self.positions, self.axes)
        return with_coords.withColumns(
            {home: F.floor(F.col(coord) / axis.cell) for home, coord, axis in axis_cols}
        )

    def spread(
        self, boxes: DataFrame, min_cols: Sequence[str], max_cols: Sequence[str]
    ) -> DataFrame:
        """Replicate bounding boxes to their cells. `_away` is a bitmask of the axes offset from the home cell."""
        offset_mask = F.lit(0)
        for bit, (axis, cell, min_col, max_col) in enumerate(
            zip(self.axes, self.cells, min_cols, max_cols)
        ):
            first = F.floor(F.col(min_col) / axis.cell)
            last = F.floor((F.col(max_col) + axis.reach) / axis.cell)
            boxes = boxes.select(
                "*", F.posexplode(F.sequence(first, last)).alias(f"{cell}_no", cell)
            )
            offset_mask += F.when(F.col(f"{cell}_no") > 0, 1 << bit).otherwise(0)
        return boxes.withColumn("_away", offset_mask)

    def within_reach(self, min_cols: Sequence[str], max_cols: Sequence[str]) -> Column:
        """Return whether both sides' bounding boxes are within reach of each other on every axis."""
        return all_of(
            F.col(f"{min_col}_{side}") <= F.col(f"{max_col}_{other_side}") + axis.reach
            for axis, min_col, max_col in zip(self.axes, min_cols, max_cols)
            for side, other_side in ("ab", "ba")
        )


def _has_skewed_cell(
    indexed: DataFrame, grid: _GridColumns, crowding: SkewConfig
) -> bool:
    if crowding.is_crowded is not None:
        return crowding.is_crowded
    return not _find_skewed_cells(
        _sample_rows(indexed), [*grid.keys, *grid.homes], crowding
    ).isEmpty()


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(_SAMPLE_FRACTION, seed=0)


def _find_skewed_cells(
    df: DataFrame, cell_key: Sequence[str], crowding: SkewConfig
) -> DataFrame:
    return (
        df.groupBy(*cell_key)
        .count()
        .filter(F.col("count") > crowding.rows_per_cell * _SAMPLE_FRACTION)
        .drop("count")
    )


def _join_on_cell(
    left: DataFrame, right: DataFrame, cell_key: Sequence[str]
) -> DataFrame:
    # Spark sorts fastest when the first sort key alone distinguishes rows.
    left, right = (
        side.withColumn("_hash", F.xxhash64(*cell_key)) for side in (left, right)
    )
    join_keys = ["_hash", *cell_key]
    # Cost depends on the number of matches, not input size, so force a sort-merge join even for small inputs.
    joined = with_side_suffix(left, "a", join_keys).join(
        with_side_suffix(right, "b", join_keys).hint("merge"), join_keys
    )
    in_lowest_shared_cell = F.col("_away_a").bitwiseAND(F.col("_away_b")) == 0
    return joined.filter((F.col("mmsi_a") < F.col("mmsi_b")) & in_lowest_shared_cell)


def _pair_with_skew_handling(
    indexed: DataFrame, grid: _GridColumns, crowding: SkewConfig
) -> DataFrame:
    """Join skewed cells through visits, which takes several shuffles, and all other cells directly.

    A pair belongs to the lowest cell that its rows share. Both strategies look up that cell's hash in
    the same materialized list, so exactly one of them emits the pair.
    """
    sample, replicated = (
        grid.spread(df, grid.positions, grid.positions)
        for df in (_sample_rows(indexed), indexed)
    )
    skewed_cells = materialize(
        _find_skewed_cells(sample, grid.cell_key, crowding), "crowds"
    )
    home_cells = skewed_cells
    for axis, cell in zip(grid.axes, grid.cells):
        home_cells = home_cells.withColumn(
            cell,
            F.explode(
                F.sequence(F.col(cell) - math.ceil(axis.reach / axis.cell), cell)
            ),
        )
    cell_hash = F.xxhash64(*grid.cell_key).alias("_listed")
    skewed_hashes = broadcast_if_small(
        skewed_cells.select(cell_hash), MAX_BROADCAST_CELLS
    )
    home_hashes = broadcast_if_small(
        materialize(home_cells.select(cell_hash).distinct(), "crowds"),
        MAX_BROADCAST_CELLS,
    )

    def matches_hash(cells: Sequence[ColumnOrName]) -> Column:
        return F.xxhash64(*grid.keys, *cells) == F.col("_listed")

    sparse_rows = replicated.join(skewed_hashes, matches_hash(grid.cells), "left_anti")
    skew_candidates = materialize(
        indexed.join(home_hashes, matches_hash(grid.homes), "left_semi"), "crowds"
    )
    lowest_shared = [F.greatest(f"{home}_a", f"{home}_b") for home in grid.homes]
    skewed_pairs = _pair_by_visits(skew_candidates, grid, crowding).join(
        skewed_hashes, matches_hash(lowest_shared), "left_semi"
    )
    return _join_on_cell(sparse_rows, sparse_rows, grid.cell_key).unionByName(
        skewed_pairs, allowMissingColumns=True
    )


def _pair_by_visits(
    indexed: DataFrame, grid: _GridColumns, crowding: SkewConfig
) -> DataFrame:
    visit_key = ["mmsi", *grid.homes]
    min_cols = grid.names("low")
    max_cols = grid.names("high")
    visits = indexed.groupBy(*grid.keys, *visit_key).agg(
        *(
            F.min(coord).alias(min_col)
            for coord, min_col in zip(grid.positions, min_cols)
        ),
        *(
            F.max(coord).alias(max_col)
            for coord, max_col in zip(grid.positions, max_cols)
        ),
    )
    replicated = grid.spread(materialize(visits, "visits"), min_cols, max_cols)
    left, right = _salt_hot_keys(
        replicated, replicated, grid.cell_key, crowding.visits_per_task
    )
    pairs = _join_on_cell(left, right, [*grid.cell_key, "_split"]).filter(
        grid.within_reach(min_cols, max_cols)
    )
    keys_a, keys_b = (
        [*grid.keys, *(f"{name}_{side}" for name in visit_key)] for side in "ab"
    )
    rows_a, rows_b = (with_side_suffix(indexed, side, grid.keys) for side in "ab")
    # Salt again: one pair of visits fans out heavily when both vessels have many rows in the cell.
    rows_b, pairs = _salt_hot_keys(
        rows_b, pairs.join(rows_a, keys_a), keys_b, crowding.visits_per_task
    )
    return pairs.join(rows_b.hint("merge"), [*keys_b, "_split"])


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Prepare a salted join: for each hot key, hash `left` into salt buckets and replicate `right` to all of them."""
    n_buckets = F.least(
        F.ceil(F.col("count") / rows_per_task), F.lit(_MAX_SALT_BUCKETS)
    )
    hot_keys = (
        left.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"), *keys)
        .limit(_MAX_SALTED_CELLS)
        .select(*keys, n_buckets.cast("int").alias("_splits"))
    )
    left, right = (
        side.join(F.broadcast(hot_keys), list(keys), "left") for side in (left, right)
    )
    n_buckets = F.coalesce("_splits", F.lit(1))
    return (
        left.withColumn("_split", F.pmod(F.hash(*left.columns), n_buckets)).drop(
            "_splits"
        ),
        right.withColumn("_split", F.explode(F.sequence(F.lit(0), n_buckets - 1))).drop(
            "_splits"
        ),
    )
