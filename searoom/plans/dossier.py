"""Combine all evidence for each suspected collision.

Ranking by distance alone favours deliberate alongside operations, where antennas come closer than in
most collisions. Independent impact indicators distinguish the two cases.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters import bystanders, evidence
from searoom.encounters.hulls import compute_hull_clearance
from searoom.encounters.pairs import COMPARISON_DECIMALS, PAIR_KEY
from searoom.feed.pings import to_pings
from searoom.functions.columns import any_of, holds
from searoom.operators.ranking import with_rank
from searoom.plans.detection import Detection

# Losing at least this fraction of a vessel's signal or speed counts as an impact indicator.
SPEED_LOSS_THRESHOLD = 0.5


def incident_dossiers(messages: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each incident with its evidence and four impact indicators, ranked by indicator count, then distance."""
    detection = Detection.of_messages(messages, study)
    all_pings = to_pings(messages)
    incidents = detection.incidents
    evidence_dfs = [
        incidents.select(*PAIR_KEY, "moment_ts", "mid_lat", "mid_lon", "dist_m"),
        compute_hull_clearance(incidents, detection.pings).select(
            *PAIR_KEY, "clearance_m"
        ),
        evidence.signal_retention(incidents, all_pings, study).select(
            *PAIR_KEY, "asymmetry"
        ),
        evidence.classify_manoeuvres(detection.tracks_around(incidents)),
        bystanders.responders(incidents, all_pings, study).select(
            *PAIR_KEY, "responders"
        ),
    ]
    speed_losses = (
        1 - F.try_divide(f"sog_after_{side}", f"sog_before_{side}") for side in "ab"
    )
    indicators = {
        "hulls_touched": F.col("clearance_m") == 0,
        "one_fell_silent": _is_significant_loss(F.col("asymmetry")),
        "one_lost_way": any_of(map(_is_significant_loss, speed_losses)),
        "help_came": F.col("responders") > 0,
    }
    dossiers = (
        reduce(lambda acc, df: acc.join(df, PAIR_KEY, "left"), evidence_dfs)
        .withColumns({name: holds(condition) for name, condition in indicators.items()})
        .select(
            *evidence_dfs[0].columns,
            "approach",
            "clearance_m",
            "asymmetry",
            "responders",
            *indicators,
        )
        .withColumn("signs", sum(F.col(name).cast("int") for name in indicators))
    )
    return with_rank(dossiers, [F.desc("signs"), "dist_m", *PAIR_KEY], "pair_rank")


def _is_significant_loss(loss: Column) -> Column:
    return F.round(loss, COMPARISON_DECIMALS) >= SPEED_LOSS_THRESHOLD
