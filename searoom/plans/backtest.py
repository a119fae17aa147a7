"""Backtest the detection against analyst reviews: which encounters it finds, and which stage drops the rest."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters.evidence import (
    join_encounter_windows,
    prefilter_encounter_windows,
)
from searoom.encounters.pairs import PAIR_KEY, close_frames, value_for_side
from searoom.feed import screening
from searoom.feed.pings import to_pings
from searoom.functions.clock import seconds_between
from searoom.functions.columns import holds
from searoom.operators.range_join import range_join, time_span
from searoom.operators.ranking import with_rank
from searoom.plans.detection import Detection
from searoom.storage.scratch import materialize

logger = logging.getLogger(__name__)

# A timestamp matches a reviewed encounter if it is within this many seconds of the review's event time.
TIME_TOLERANCE_S = 600

# Drop reasons, indexed by the number of stages both vessels pass with a ping within the time tolerance.
_PING_DROP_REASONS = ("unheard", "outside_study", "screened_out", "gps_jumps")
_MEETING_KEYS = [*PAIR_KEY, "moment_ts"]


def trace_reviews(
    messages: DataFrame, reviews: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each review with its `outcome`: the first stage that drops its encounter, or "detected".

    Detected encounters also include the pair's dist_m and its pair_rank among all qualifying pairs.
    The reviews do not affect the detection.
    """
    normalized_reviews = reviews.select(
        "review_id",
        "verdict",
        F.least("mmsi_1", "mmsi_2").alias("mmsi_a"),
        F.greatest("mmsi_1", "mmsi_2").alias("mmsi_b"),
        F.col("event_ts").cast("timestamp").alias("moment_ts"),
    )
    encounters = materialize(
        normalized_reviews.select(*_MEETING_KEYS).distinct(), "meetings"
    )
    detection = Detection.of_messages(messages, study)
    candidate_tracks = materialize(
        prefilter_encounter_windows(
            encounters, detection.tracks, TIME_TOLERANCE_S, TIME_TOLERANCE_S
        ),
        "near-tracks",
    )
    pairs = materialize(detection.pairs, "pairs")
    ranked = with_rank(
        detection.closest_moments(pairs.filter("qualifies")),
        ["dist_m", *PAIR_KEY],
        "pair_rank",
    )

    close_minutes = F.col("close_minutes")
    pair_drop_reason = (
        F.when(F.col("was_close").isNull(), "not_close")
        .when(close_minutes < study.min_close_minutes, "fleeting")
        .when(close_minutes > study.max_close_minutes, "lying_together")
        .when(~F.col("qualifies"), "slow")
        .when(~_is_within_tolerance("closest_ts"), "other_moment")
    )
    drop_reason = F.coalesce(
        F.get(F.lit(list(_PING_DROP_REASONS)), F.coalesce("stages", F.lit(0))),
        pair_drop_reason,
    )
    return (
        normalized_reviews.join(
            _count_stages_passed(
                encounters, to_pings(messages), candidate_tracks, study
            ),
            _MEETING_KEYS,
            "left",
        )
        .join(
            _close_meetings(encounters, candidate_tracks, study), _MEETING_KEYS, "left"
        )
        .join(pairs.select(*PAIR_KEY, close_minutes, "qualifies"), PAIR_KEY, "left")
        .join(
            ranked.select(
                *PAIR_KEY, "pair_rank", "dist_m", F.col("moment_ts").alias("closest_ts")
            ),
            PAIR_KEY,
            "left",
        )
        .select(
            "review_id",
            "verdict",
            *PAIR_KEY,
            F.coalesce(drop_reason, F.lit("detected")).alias("outcome"),
            *(
                F.when(drop_reason.isNull(), F.col(name)).alias(name)
                for name in ("pair_rank", "dist_m")
            ),
        )
    )


def report_outcomes(traced_reviews: DataFrame) -> None:
    """Log the review count for each outcome, grouped by verdict."""
    counts = traced_reviews.groupBy("verdict", "outcome").count()
    entries = F.sort_array(F.collect_list(F.format_string("%s %d", "outcome", "count")))
    for verdict, outcomes in (
        counts.groupBy("verdict").agg(entries).orderBy("verdict").toLocalIterator()
    ):
        logger.info("%s: %s", verdict or "undecided", ", ".join(outcomes))


def _count_stages_passed(
    encounters: DataFrame, pings: DataFrame, candidate_tracks: DataFrame, study: Study
) -> DataFrame:
    """Count, per encounter, the `stages` after which both vessels have a ping within the time tolerance.

    The stages are reception, area filtering, screening and cleaning.
    """
    stage_checks = (
        holds(screening.passes_rules(rules, study))
        for rules in (screening.AREA_RULES, screening.ALL_RULES)
    )
    received_pings = prefilter_encounter_windows(
        encounters, pings, TIME_TOLERANCE_S, TIME_TOLERANCE_S
    ).select(
        "mmsi",
        "ts",
        sum((check.cast("int") for check in stage_checks), F.lit(1)).alias("stages"),
    )
    clean_pings = candidate_tracks.select(
        "mmsi", "ts", F.lit(len(_PING_DROP_REASONS)).alias("stages")
    )
    max_stages = (
        F.coalesce(F.max(value_for_side(side, "stages")), F.lit(0)) for side in "ab"
    )
    matched_pings = join_encounter_windows(
        encounters,
        received_pings.union(clean_pings).distinct(),
        TIME_TOLERANCE_S,
        TIME_TOLERANCE_S,
    )
    return matched_pings.groupBy(*_MEETING_KEYS).agg(
        F.least(*max_stages).alias("stages")
    )


def _close_meetings(
    encounters: DataFrame, candidate_tracks: DataFrame, study: Study
) -> DataFrame:
    """Return the encounters whose pair has a close frame with both timestamps within the time tolerance."""
    frames = (
        close_frames(candidate_tracks, study.close_m)
        .select(*PAIR_KEY, F.col("ts_a").alias("ts"), "ts_b")
        .distinct()
    )
    matched_frames = range_join(
        encounters,
        frames,
        [
            time_span(
                "moment_ts",
                TIME_TOLERANCE_S,
                TIME_TOLERANCE_S,
                cell_s=2 * TIME_TOLERANCE_S,
            )
        ],
        PAIR_KEY,
    )
    return (
        matched_frames.filter(_is_within_tolerance("ts_b"))
        .select(*_MEETING_KEYS, F.lit(True).alias("was_close"))
        .distinct()
    )


def _is_within_tolerance(ts_col: str) -> Column:
    return F.abs(seconds_between("moment_ts", ts_col)) <= TIME_TOLERANCE_S
