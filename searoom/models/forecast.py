"""Forecast vessel positions five minutes ahead.

The baseline is dead reckoning, which extrapolates the last minute's velocity. A linear model learns a
correction from mean velocities over longer lookback windows, which smooths GPS noise and captures speed
changes. The east and north axes share coefficients because motion at sea is assumed to be isotropic.
"""

import json
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    add_seconds,
    clock_minute,
    day_start,
)
from searoom.functions.columns import all_of, total
from searoom.functions.geo import (
    METRES_PER_DEGREE,
    METRES_PER_NM,
    distance_m,
    metres_per_degree_east,
    plane_offset,
    wrap_degrees,
)
from searoom.models.quality import report_metrics
from searoom.operators.once import with_columns_no_pushdown
from searoom.storage.folders import Folder
from searoom.storage.publishing import publishing
from searoom.storage.scratch import materialize
from searoom.tracks.resampling import resample

HORIZON_MINUTES = 5
# Lookback windows, in minutes, over which velocity is averaged.
LOOKBACK_MINUTES = (1, 2, 4)

_AXES = ("east", "north")
_BLOCK_MINUTES = 360
# Cauchy loss scale: an example with this residual gets half weight. Outliers from GPS faults and sharp
# manoeuvres have far larger residuals and would dominate an ordinary least-squares fit.
_HALF_WEIGHT_M = 50.0
_REWEIGHT_ITERATIONS = 4
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class Forecaster:
    """Linear correction to dead reckoning, with one weight per lookback window."""

    weights: tuple[float, ...] = (0.0,) * len(LOOKBACK_MINUTES)

    @classmethod
    def train(cls, positions: DataFrame, study: Study = DEFAULT_STUDY) -> "Forecaster":
        """Fit with a Cauchy loss on all resampled positions that have full history and a known target.

        Uses iteratively reweighted least squares, with one aggregation per iteration. With no training
        examples, the model falls back to plain dead reckoning.
        """
        delta = dict(zip(_AXES, plane_offset("lat", "lon", "ahead.lat", "ahead.lon")))
        by_axis = (
            F.struct(
                F.col(a).alias("pace"), (delta[a] - _dead_reckoning(a)).alias("miss")
            )
            for a in _AXES
        )
        examples = (
            _with_motion_features(positions, study)
            .filter(F.col("has_history") & F.col("ahead").isNotNull())
            .select(F.inline(F.array(*by_axis)))
        )
        examples = materialize(examples, "movements")
        model = cls()
        features = [F.col("pace")[i] for i in range(len(LOOKBACK_MINUTES))]
        target = F.col("miss")
        for _ in range(_REWEIGHT_ITERATIONS):
            sample_weight = 1 / (
                1 + ((target - model._correction("pace")) / _HALF_WEIGHT_M) ** 2
            )
            sums = examples.agg(
                *(
                    total(sample_weight * x * y)
                    for x in features
                    for y in [*features, target]
                )
            ).first()
            normal_eqs = np.reshape(sums, (len(LOOKBACK_MINUTES), -1))
            ridge = (
                _RIDGE_PENALTY
                * (1 + normal_eqs.trace())
                * np.eye(len(LOOKBACK_MINUTES))
            )
            model = cls(
                tuple(
                    np.linalg.solve(
                        normal_eqs[:, :-1] + ridge, normal_eqs[:, -1]
                    ).tolist()
                )
            )
        return model

    def _correction(self, velocities_col: str) -> Column:
        return sum(
            F.col(velocities_col)[i] * weight for i, weight in enumerate(self.weights)
        )

    def save(self, folder: Folder) -> None:
        """Save the model to an empty folder."""
        folder.create_text(
            "weights.json", json.dumps(dict(zip(LOOKBACK_MINUTES, self.weights)))
        )

    @classmethod
    def load(cls, folder: Folder) -> "Forecaster":
        """Load a saved model."""
        return cls(tuple(json.loads(folder.read_text("weights.json")).values()))

    def predict(self, positions: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
        """Return each resampled position with its forecast and, where known, the actual future position."""
        east, north = (_dead_reckoning(axis) + self._correction(axis) for axis in _AXES)
        return _with_motion_features(positions, study).select(
            "mmsi",
            "ts",
            "lat",
            "lon",
            (F.col("lat") + north / METRES_PER_DEGREE).alias("pred_lat"),
            wrap_degrees(F.col("lon") + east / metres_per_degree_east("lat")).alias(
                "pred_lon"
            ),
            F.col("ahead.lat").alias("true_lat"),
            F.col("ahead.lon").alias("true_lon"),
        )


def forecast_positions(
    tracks: DataFrame, test_start: date, output_path: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train on tracks before `test_start`, save the model, and forecast each minute of the test period."""
    is_test = F.col("ts") >= day_start(test_start)
    with publishing(tracks.sparkSession, output_path) as folder:
        Forecaster.train(resample(tracks.filter(~is_test)), study).save(folder)
        # Skip older pings, which cannot affect the forecasts.
        recent_tracks = tracks.filter(
            F.col("ts") >= add_seconds(day_start(test_start), -SECONDS_PER_HOUR)
        )
        forecasts = (
            Forecaster.load(folder)
            .predict(resample(recent_tracks), study)
            .filter(is_test)
        )
        forecasts = materialize(forecasts, "forecasts")
        report_metrics(folder, _compute_error_metrics(forecasts))
    return forecasts.drop("lat", "lon")


def _with_motion_features(positions: DataFrame, study: Study) -> DataFrame:
    """Add the target position `ahead` and per-lookback velocities `east` and `north`, in metres per minute.

    Tracks are partitioned into blocks of a few hours that overlap by the lookback and the forecast horizon.
    A missing or implausibly high velocity falls back to that of the nearest valid lookback window, or 0.
    """
    minute = F.col("t_min")
    block_bounds = (
        F.floor((minute + shift) / _BLOCK_MINUTES)
        for shift in (-HORIZON_MINUTES, max(LOOKBACK_MINUTES))
    )
    block_window = Window.partitionBy("mmsi", "block").orderBy("t_min")
    offsets = {
        "ahead": HORIZON_MINUTES,
        **{f"back_{lag}": -lag for lag in LOOKBACK_MINUTES},
    }
    offset_positions = {
        name: F.first(F.struct("lat", "lon")).over(
            block_window.rangeBetween(offset, offset)
        )
        for name, offset in offsets.items()
    }

    velocities = {}
    for lag in LOOKBACK_MINUTES:
        east, north = (
            m / lag
            for m in plane_offset(f"back_{lag}.lat", f"back_{lag}.lon", "lat", "lon")
        )
        is_plausible = (
            F.hypot(east, north)
            <= study.max_knots * METRES_PER_NM * SECONDS_PER_MINUTE / SECONDS_PER_HOUR
        )
        velocities[f"pace_{lag}"] = F.when(
            is_plausible, F.struct(east.alias("east"), north.alias("north"))
        )

    def impute_velocity(axis: str, lag: int) -> Column:
        nearest_lags = sorted(
            LOOKBACK_MINUTES, key=lambda candidate: abs(candidate - lag)
        )
        return F.coalesce(
            *(f"pace_{candidate}.{axis}" for candidate in nearest_lags), F.lit(0.0)
        )

    windowed = (
        positions.withColumn("t_min", clock_minute("ts"))
        .withColumn("block", F.explode(F.sequence(*block_bounds)))
        .withColumns(offset_positions)
        .filter(F.col("block") == F.floor(minute / _BLOCK_MINUTES))
    )
    return (
        with_columns_no_pushdown(windowed, velocities)
        .withColumns(
            {
                axis: F.array(*(impute_velocity(axis, lag) for lag in LOOKBACK_MINUTES))
                for axis in _AXES
            }
        )
        .withColumn(
            "has_history", all_of(F.col(name).isNotNull() for name in velocities)
        )
    )


def _dead_reckoning(axis: str) -> Column:
    return F.col(axis)[0] * HORIZON_MINUTES


def _compute_error_metrics(forecasts: DataFrame) -> dict:
    error = distance_m("pred_lat", "pred_lon", "true_lat", "true_lon")
    displacement = distance_m("lat", "lon", "true_lat", "true_lon")
    metrics = forecasts.agg(
        F.count("true_lat").alias("examples"),
        F.percentile_approx(error, 0.5).alias("median_error_m"),
        F.percentile_approx(error, 0.9).alias("p90_error_m"),
        F.percentile_approx(displacement, 0.5).alias("median_movement_m"),
    )
    return metrics.first().asDict()
