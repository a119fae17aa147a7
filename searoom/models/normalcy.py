"""Anomaly scoring of a vessel's movement relative to other vessels in the same area.

The baseline is a set of speed and course histograms for three increasingly specific contexts: ship
type, grid cell, and both combined. Each vessel has a total weight of one per visited cell, so frequent
visitors such as ferries cannot dominate the baseline. Scoring excludes the vessel's own weight
(leave-one-out). Contexts with few vessels are smoothed towards the broader context.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import COARSE_CELL_DEG, DEFAULT_STUDY, UNKNOWN, Study
from searoom.encounters.evidence import join_encounter_windows
from searoom.encounters.pairs import PAIR_KEY, explode_by_vessel
from searoom.functions.clock import SECONDS_PER_MINUTE
from searoom.functions.columns import literal_rows
from searoom.functions.geo import grid_cells
from searoom.storage.publishing import publishing
from searoom.storage.scratch import materialize
from searoom.tracks.movements import to_movements

# Bins per histogram. Speed bins span 2.5 knots (the last is open-ended) and course bins span 30 degrees.
NUM_BINS = 12
KNOTS_PER_BIN = 2.5
# Smoothing strength: the broader context acts as a prior with this pseudo-count of vessels.
PRIOR_VESSELS = 3.0

_MOVEMENT_S = 3 * SECONDS_PER_MINUTE
_CONTEXTS = (
    ["ship_type"],
    ["lat_cell", "lon_cell"],
    ["ship_type", "lat_cell", "lon_cell"],
)
_HISTOGRAM_KEYS = [*_CONTEXTS[-1], "measure"]
_MEASURES = ("speed", "course")


def score_encounters(
    encounters: DataFrame,
    tracks: DataFrame,
    ship_types: DataFrame,
    output_path: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit and save the baseline, then score both vessels in each encounter around their closest approach.

    speed_score and course_score are mean surprisals in bits: near 0 when all local traffic behaves the
    same way, 3.6 with no baseline data, and higher for rare behaviour. anomaly_score is their mean.
    """
    spark = encounters.sparkSession
    observations = materialize(observe(tracks, ship_types, study), "observations")
    with publishing(spark, output_path) as folder:
        fit_baseline_histograms(observations).write.parquet(f"{folder.path}/norms")
    baseline = spark.read.parquet(f"{output_path}/norms")

    encounter_observations = join_encounter_windows(
        encounters, observations, study.track_reach_s, study.track_reach_s
    )
    scores = {
        f"{measure}_score": F.avg(
            F.when(F.col("measure") == measure, F.col("surprisal"))
        )
        for measure in _MEASURES
    }
    scored = (
        with_surprisal(encounter_observations, baseline)
        .groupBy(*PAIR_KEY, "mmsi", "ship_type")
        .agg(
            F.count("*").alias("observations"),
            *(score.alias(name) for name, score in scores.items()),
        )
    )
    speed_score, course_score = map(F.col, scores)
    return (
        explode_by_vessel(encounters)
        .select(*PAIR_KEY, "mmsi", "moment_ts", "dist_m")
        .join(scored, [*PAIR_KEY, "mmsi"], "left")
        .fillna({"observations": 0, "ship_type": UNKNOWN})
        .withColumn(
            "anomaly_score",
            F.coalesce((speed_score + course_score) / 2, speed_score, course_score),
        )
    )


def observe(
    tracks: DataFrame, ship_types: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per movement and measure with its bin, weight and the vessel's total weights.

    own_in_bin and own_in_all hold the vessel's total weight in that bin and across all bins, with one entry
    per context. A vessel has at most one movement every three minutes, which bounds window partition sizes.
    """
    bins = {
        "speed": F.when(
            F.col("sog") >= 0,
            F.floor(F.least(F.col("sog") / KNOTS_PER_BIN, F.lit(NUM_BINS - 1))),
        ),
        "course": F.floor(F.col("course") * NUM_BINS / 360 + 0.5) % NUM_BINS,
    }
    count_in_cell = F.count("*").over(Window.partitionBy("mmsi", *_HISTOGRAM_KEYS))

    def sum_vessel_weights(*extra_keys: str) -> Column:
        windows = (
            Window.partitionBy("mmsi", "measure", *context, *extra_keys)
            for context in _CONTEXTS
        )
        return F.array(*(F.sum("weight").over(window) for window in windows))

    return (
        to_movements(tracks, _MOVEMENT_S, study)
        .join(ship_types.select("mmsi", "ship_type"), "mmsi", "left")
        .fillna({"ship_type": UNKNOWN})
        .withColumns(grid_cells(COARSE_CELL_DEG))
        .select(
            "mmsi", "ts", *_CONTEXTS[-1], literal_rows(["measure", "bin"], bins.items())
        )
        .filter(F.col("bin").isNotNull())
        .repartition("mmsi", "measure")
        .withColumn("weight", 1 / count_in_cell)
        .withColumns(
            {
                "own_in_bin": sum_vessel_weights("bin"),
                "own_in_all": sum_vessel_weights(),
            }
        )
    )


def fit_baseline_histograms(observations: DataFrame) -> DataFrame:
    """Sum vessel weights by ship type, grid cell, measure and bin."""
    return observations.groupBy(*_HISTOGRAM_KEYS, "bin").agg(
        F.sum("weight").alias("vessels")
    )


def with_surprisal(observations: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add `surprisal`, the negative log2 probability of each observation with its own vessel excluded."""
    scored = observations.withColumn("chance", F.lit(1 / NUM_BINS))
    for context_index, context in enumerate(_CONTEXTS):
        histogram_keys = [*context, "measure"]
        counts = (
            baseline.groupBy(*histogram_keys, "bin")
            .agg(F.sum("vessels").alias("in_bin"))
            .withColumn(
                "in_all", F.sum("in_bin").over(Window.partitionBy(*histogram_keys))
            )
        )
        smoothed_weight = _leave_one_out_weight(
            "in_bin", context_index
        ) + PRIOR_VESSELS * F.col("chance")
        scored = (
            scored.join(counts, [*histogram_keys, "bin"])
            .withColumn(
                "chance",
                smoothed_weight
                / (_leave_one_out_weight("in_all", context_index) + PRIOR_VESSELS),
            )
            .drop("in_bin", "in_all")
        )
    return scored.withColumn("surprisal", -F.log2("chance")).drop("chance")


def _leave_one_out_weight(weight_col: str, context_index: int) -> Column:
    return F.greatest(
        F.col(weight_col) - F.col(f"own_{weight_col}")[context_index], F.lit(0.0)
    )
