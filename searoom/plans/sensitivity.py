"""Sensitivity analysis of the detection rules and thresholds."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters import pairs
from searoom.encounters.pairs import PAIR_KEY
from searoom.feed import screening
from searoom.functions.columns import literal_rows
from searoom.operators.ranking import top_n_per_group
from searoom.plans.variants import Variant, pairs_by_variant

# Non-vessel transmitters, excluded even by the least restrictive rule set.
FIXED_STATIONS = ("Base Station", "AtoN", "Search and Rescue Transponder")

_LIMIT_COLUMNS = ("min_minutes", "max_minutes", "min_knots")


@dataclass(frozen=True)
class Sweep:
    """The values to try for each threshold."""

    close_m: Sequence[int] = (100, 250, 500, 1000)
    min_minutes: Sequence[int] = (2, 3, 5)
    max_minutes: Sequence[int] = (15, 30, 60)
    min_knots: Sequence[float] = (1, 2)


def sweep_thresholds(tracks: DataFrame, grid: Sweep = Sweep()) -> DataFrame:
    """Return the qualifying pair count and closest pair for each combination of thresholds.

    All combinations share a single proximity join at the largest distance.
    """
    distances = F.explode(F.lit(list(grid.close_m))).alias("close_m")
    limits = literal_rows(
        _LIMIT_COLUMNS, product(grid.min_minutes, grid.max_minutes, grid.min_knots)
    )
    distance_bucket = F.coalesce(
        *(F.when(F.col("dist_m") < m, m) for m in sorted(grid.close_m))
    )
    frames = pairs.close_frames(tracks, max(grid.close_m)).withColumn(
        "tightest", distance_bucket
    )
    minutes = (
        pairs.pair_minutes(frames, ["tightest"])
        .select("*", distances)
        .filter(F.col("close_m") >= F.col("tightest"))
    )
    summary = pairs.summarise_pairs(
        pairs.merge_pair_minutes(minutes, ["close_m"]), ["close_m"]
    )
    settings = _single_row_df(tracks).select(distances).select("*", limits)
    return _summarise_by_setting(
        summary.select("*", limits).filter(_within_run_limits()), settings
    )


def ablate_rules(messages: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Disable each rule in turn, returning the detection result and the count of pairs only that rule excludes.

    The bounding box filter always applies, and pings with a null speed are always dropped.
    """
    rule_results = screening.evaluate_rules(study)
    optional_rules = {
        rule.__name__: passed
        for rule, passed in rule_results.items()
        if rule is not screening.box
    }
    pings = (
        screening.screen_messages(messages, study, [screening.box])
        .filter(F.col("sog").isNotNull())
        .withColumns(
            {
                f"fails_{name}": (~passed).cast("int")
                for name, passed in optional_rules.items()
            }
        )
        .withColumn("failures", sum(F.col(f"fails_{name}") for name in optional_rules))
    )
    failures = F.col("failures")
    ping_variants = {
        "none": Variant(failures == 0),
        **{
            name: Variant(failures == F.col(f"fails_{name}")) for name in optional_rules
        },
        "gps_jumps": Variant(failures == 0, removes_jumps=False),
    }
    relaxed_studies = {
        "min_minutes": replace(study, min_close_minutes=0),
        "max_minutes": replace(study, max_close_minutes=math.inf),
        "mean_speed": replace(study, min_mean_knots=-math.inf),
    }
    runs = {
        name: (variant_index, study) for variant_index, name in enumerate(ping_variants)
    }
    runs |= {
        name: (0, relaxed_study) for name, relaxed_study in relaxed_studies.items()
    }

    summary = pairs_by_variant(pings, list(ping_variants.values()), study)
    # A pair has at most one row per run, so collect_list is safe for comparing runs with the "none" baseline.
    runs_by_pair = (
        _qualifying_pairs(summary, "left_out", runs)
        .groupBy(*PAIR_KEY)
        .agg(
            F.every(F.col("left_out") != "none").alias("is_new"),
            F.collect_list(F.struct("left_out", "min_dist_m")).alias("runs"),
        )
    )
    settings = _single_row_df(messages).select(
        F.explode(F.lit(list(runs))).alias("left_out")
    )
    qualifying = runs_by_pair.select(*PAIR_KEY, "is_new", F.inline("runs"))
    return _summarise_by_setting(
        qualifying, settings, F.count_if("is_new").alias("new_pairs")
    )


def replay_refinement(
    messages: DataFrame, study: Study = DEFAULT_STUDY, top_n: int = 5
) -> DataFrame:
    """Return the closest pairs under five progressively stricter rule sets that remove false positives.

    Set 0 has the basic rules. Later sets add limits on duration and mean speed (boats moored together),
    the ship MMSI rule (aircraft overhead), the name rule (pilot boats without a ship type) and the
    transponder class rule (pleasure craft rafted up).
    """
    base_rules = [
        screening.box,
        screening.period,
        screening.radius,
        screening.nav_status,
        screening.min_speed,
        screening.ship_type,
    ]
    ping_filters = [~F.col("mobile_type").isin(*FIXED_STATIONS)]
    for rule in (screening.ship_mmsi, screening.vessel_name, screening.mobile_type):
        ping_filters.append(ping_filters[-1] & rule(study))
    relaxed_study = replace(study, max_close_minutes=math.inf, min_mean_knots=-math.inf)
    runs = dict(
        enumerate(
            [
                (0, relaxed_study),
                *((variant_index, study) for variant_index in range(len(ping_filters))),
            ]
        )
    )

    pings = screening.screen_messages(messages, study, base_rules)
    summary = pairs_by_variant(
        pings, [Variant(condition) for condition in ping_filters], study
    )
    qualifying = _qualifying_pairs(summary, "round_no", runs)
    ranked = top_n_per_group(
        qualifying, ["round_no"], ["min_dist_m", *PAIR_KEY], top_n, "pair_rank"
    )
    return ranked.select(
        "round_no", "pair_rank", *PAIR_KEY, "min_dist_m", "close_minutes"
    )


def _qualifying_pairs(
    summary: DataFrame, run_col: str, runs: dict[str | int, tuple[int, Study]]
) -> DataFrame:
    """Return the qualifying pairs for each run, defined by a variant index and a study's thresholds."""
    settings = [
        (
            run_id,
            variant_index,
            study.min_close_minutes,
            float(study.max_close_minutes),
            study.min_mean_knots,
        )
        for run_id, (variant_index, study) in runs.items()
    ]
    pairs_with_settings = summary.select(
        "*", literal_rows([run_col, "of_variant", *_LIMIT_COLUMNS], settings)
    )
    return pairs_with_settings.filter(
        (F.col("variant") == F.col("of_variant")) & _within_run_limits()
    )


def _within_run_limits() -> Column:
    return pairs.meets_encounter_thresholds(*map(F.col, _LIMIT_COLUMNS))


def _summarise_by_setting(
    qualifying: DataFrame, settings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the qualifying pair count and closest pair per setting, including settings with no pairs."""
    closest = F.min(
        F.when(F.col("mmsi_a").isNotNull(), F.struct("min_dist_m", *PAIR_KEY))
    )
    return (
        qualifying.unionByName(settings, allowMissingColumns=True)
        .groupBy(*settings.columns)
        .agg(
            F.count("mmsi_a").alias("qualifying_pairs"),
            *extra_aggs,
            *(closest[name].alias(name) for name in (*PAIR_KEY, "min_dist_m")),
        )
    )


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1)
