"""Classify encounters as collisions, passings or routine close operations, using analyst verdicts as labels.

A *meeting* is a vessel pair and a timestamp. Its features come from both vessels' unscreened pings within
an hour of it: proximity and its duration, changes in speed and reporting rate, and self-reported attributes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, SOG_NOT_AVAILABLE, Study
from searoom.encounters.evidence import (
    join_encounter_windows,
    prefilter_encounter_windows,
)
from searoom.encounters.pairs import PAIR_KEY, value_for_side
from searoom.feed import screening
from searoom.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    clock_minute,
    day_start,
    seconds_between,
)
from searoom.functions.columns import contains_any, holds
from searoom.functions.geo import angle_between, distance_m, is_located
from searoom.models.forests import Forest, evaluate_classifier, feature_array
from searoom.models.quality import report_metrics
from searoom.storage.publishing import publishing
from searoom.storage.scratch import materialize

COLLISION, PASSING = "collision", "passing"

MEETING_KEYS = [*PAIR_KEY, "moment_ts"]

# Keywords that identify a vessel's role in its uppercased ship type, name or navigational status.
_ROLE_KEYWORDS = {
    "pilot": ("PILOT",),
    "tug": ("TUG", "TOWING"),
    "rescue": ("RESCUE", "SAR ", "LAW ENFORCEMENT"),
    "fishing": ("FISHING",),
    "disabled": ("NOT UNDER COMMAND", "AGROUND"),
}

# Time windows for comparing speeds and reporting rates, in minutes relative to the meeting.
_PHASES = {"before": (-12, -2), "during": (-2, 2), "after": (2, 12), "later": (12, 60)}
_DISTANCES_M = (50, 150, 500)


def classify_reviews(
    reviews: DataFrame,
    pings: DataFrame,
    test_start: date,
    output_path: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train on labelled events before `test_start`, save the model, and score all reviews."""
    examples = reviews.select(
        "review_id",
        F.least("mmsi_1", "mmsi_2").alias("mmsi_a"),
        F.greatest("mmsi_1", "mmsi_2").alias("mmsi_b"),
        F.col("event_ts").alias("moment_ts"),
        (F.col("event_ts") >= day_start(test_start)).alias("is_test"),
        F.col("verdict").alias("label"),
    )
    examples = materialize(with_meeting_features(examples, pings, study), "meetings")
    is_test = F.col("is_test")
    has_verdict = F.col("label").isNotNull()
    with publishing(reviews.sparkSession, output_path) as folder:
        Forest.train(examples.filter(has_verdict & ~is_test), fallback=PASSING).save(
            folder
        )
        scored = Forest.load(folder).score(examples, COLLISION)
        report_metrics(
            folder, evaluate_classifier(scored.filter(has_verdict & is_test), COLLISION)
        )
    return scored.select(
        "review_id",
        "is_test",
        F.col("predicted").alias("predicted_verdict"),
        F.col("score").alias("collision_score"),
    )


def with_meeting_features(
    meetings: DataFrame, pings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add `features` to rows with mmsi_a, mmsi_b and moment_ts. Features do not depend on vessel order."""
    vessel_minutes = _vessel_minutes(
        meetings.select(*MEETING_KEYS).distinct(), pings, study
    )
    vessel_minutes = materialize(vessel_minutes, "meeting-minutes")
    behaviour = _behaviour_features(vessel_minutes)
    geometry = _geometry_features(vessel_minutes)
    feature_cols = [
        *behaviour.drop(*MEETING_KEYS).columns,
        *geometry.drop(*MEETING_KEYS).columns,
    ]
    enriched = meetings.join(
        behaviour.join(geometry, MEETING_KEYS), MEETING_KEYS, "left"
    )
    return enriched.select(*meetings.columns, feature_array(feature_cols))


def _role_flags(study: Study) -> dict[str, Column]:
    vessel_text = F.upper(
        F.concat_ws(" ", "ship_type", "vessel_name", "nav_status", F.lit(""))
    )
    return {
        **{
            f"is_{role}": contains_any(vessel_text, keywords)
            for role, keywords in _ROLE_KEYWORDS.items()
        },
        "is_moored": ~screening.nav_status(study),
        "is_commercial": holds(screening.mobile_type(study)),
        "is_ship": screening.ship_mmsi(study),
    }


def _vessel_minutes(meetings: DataFrame, pings: DataFrame, study: Study) -> DataFrame:
    """Aggregate pings by meeting, vessel and minute, which limits each meeting to about 240 rows."""
    role_flags = _role_flags(study)
    has_fix = is_located() & ((F.col("lat") != 0) | (F.col("lon") != 0))
    measures = {
        "lat": F.when(has_fix, F.col("lat")),
        "lon": F.when(has_fix, F.col("lon")),
        "sog": F.when(F.col("sog") != SOG_NOT_AVAILABLE, F.col("sog")),
        "cog": F.when(F.col("cog") < 360, F.col("cog")),
        "length_m": F.col("length_m"),
        **{role: flag.cast("int") for role, flag in role_flags.items()},
    }
    deduped = (
        prefilter_encounter_windows(meetings, pings, SECONDS_PER_HOUR, SECONDS_PER_HOUR)
        .groupBy("mmsi", "ts")
        .agg(*(F.max(expr).alias(name) for name, expr in measures.items()))
    )
    agg_overrides = {"lon": F.median, "lat": F.median, "cog": F.max}
    return (
        join_encounter_windows(meetings, deduped, SECONDS_PER_HOUR, SECONDS_PER_HOUR)
        .groupBy(*MEETING_KEYS, "side", clock_minute("ts").alias("t_min"))
        .agg(
            (F.avg(seconds_between("moment_ts", "ts")) / SECONDS_PER_MINUTE).alias(
                "offset"
            ),
            *(agg_overrides.get(name, F.avg)(name).alias(name) for name in measures),
        )
    )


def _behaviour_features(vessel_minutes: DataFrame) -> DataFrame:
    """Compute attribute and behaviour features per vessel, then take the min and max across the pair."""
    in_phase = {
        phase: F.col("offset").between(*bounds) for phase, bounds in _PHASES.items()
    }
    avg_speed = {
        phase: F.avg(F.when(condition, F.col("sog")))
        for phase, condition in in_phase.items()
    }
    reported_minutes = {
        phase: F.count_if(condition) for phase, condition in in_phase.items()
    }
    features = {
        **{f"sog_{phase}": expr for phase, expr in avg_speed.items()},
        "speed_kept": F.try_divide(avg_speed["after"], avg_speed["before"]),
        "signal_kept": F.try_divide(
            reported_minutes["after"], reported_minutes["before"]
        ),
        "heard_later": reported_minutes["later"],
        "length_m": F.max("length_m"),
        **{
            role: F.avg(role)
            for role in vessel_minutes.columns
            if role.startswith("is_")
        },
    }
    vessel_features = vessel_minutes.groupBy(*MEETING_KEYS, "side").agg(
        *(expr.alias(name) for name, expr in features.items())
    )
    return vessel_features.groupBy(*MEETING_KEYS).agg(
        *(
            agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
            for name in features
            for agg_fn in (F.min, F.max)
        )
    )


def _geometry_features(vessel_minutes: DataFrame) -> DataFrame:
    """Compute the pair's separation, time at close range, and course and speed differences while close."""
    pair_minutes = vessel_minutes.groupBy(*MEETING_KEYS, "t_min").agg(
        F.avg("offset").alias("offset"),
        *(
            F.max(value_for_side(side, name)).alias(f"{name}_{side}")
            for side in "ab"
            for name in ("lat", "lon", "sog", "cog")
        ),
    )
    separation = F.col("apart_m")
    is_close = separation < max(_DISTANCES_M)
    features = {
        "least_m": F.min(separation),
        **{
            f"minutes_under_{threshold}": F.count_if(separation < threshold)
            for threshold in _DISTANCES_M
        },
        **{
            f"apart_{phase}": F.median(
                F.when(F.col("offset").between(*bounds), separation)
            )
            for phase, bounds in _PHASES.items()
        },
        "course_angle": F.avg(F.when(is_close, angle_between("cog_a", "cog_b"))),
        "speed_difference": F.avg(
            F.when(is_close, F.abs(F.col("sog_a") - F.col("sog_b")))
        ),
    }
    return (
        pair_minutes.withColumn(
            "apart_m", distance_m("lat_a", "lon_a", "lat_b", "lon_b")
        )
        .groupBy(*MEETING_KEYS)
        .agg(*(expr.alias(name) for name, expr in features.items()))
    )
