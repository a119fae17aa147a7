"""The nine rules that filter the feed to moving commercial ships in the study area.

Each rule takes a study config and returns a predicate that a ping must satisfy. A null result
fails, as in any filter; `evaluate_rules` converts the results to non-null booleans.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.feed.pings import to_pings
from searoom.functions.clock import SECONDS_PER_DAY, add_seconds, day_start
from searoom.functions.columns import all_of, contains_any, holds
from searoom.functions.geo import distance_km, is_located
from searoom.operators.once import with_columns_no_pushdown

Rule = Callable[[Study], Column]


def centre_km(study: Study = DEFAULT_STUDY) -> Column:
    """Return a ping's distance in kilometres from the centre of the study area."""
    return distance_km("lat", "lon", study.area.centre_lat, study.area.centre_lon)


def box(study: Study) -> Column:
    """Check that the position is within the study area's bounding box."""
    return F.col("lat").between(*study.area.lat_range) & F.col("lon").between(
        *study.area.lon_range
    )


def ship_mmsi(study: Study) -> Column:
    """Check that the MMSI belongs to a ship, not an aircraft, beacon or shore station."""
    return F.col("mmsi").between(*study.ship_mmsi)


def period(study: Study) -> Column:
    """Check that the timestamp is within the study period."""
    start, end = period_bounds(study)
    return (F.col("ts") >= start) & (F.col("ts") < end)


def radius(study: Study) -> Column:
    """Check that the position is valid and within the study area's radius."""
    return is_located() & (centre_km(study) <= study.area.radius_km)


def mobile_type(study: Study) -> Column:
    """Check that the transponder class is one used by commercial ships."""
    return F.col("mobile_type").isin(*study.mobile_types)


def nav_status(study: Study) -> Column:
    """Check that the vessel does not report a stationary navigational status."""
    status = F.col("nav_status")
    return status.isNull() | ~status.isin(*study.stationary_statuses)


def min_speed(study: Study) -> Column:
    """Check that the reported speed is finite and at least the minimum, to exclude drifting vessels."""
    return (F.col("sog") >= study.min_sog) & (F.col("sog") < float("inf"))


def ship_type(study: Study) -> Column:
    """Check that the ship type, if present, contains no service craft keyword."""
    return ~contains_any(F.lower("ship_type"), study.service_type_words)


def vessel_name(study: Study) -> Column:
    """Check that the vessel name, if present, contains no service craft keyword."""
    return ~contains_any(F.upper("vessel_name"), study.service_name_words)


AREA_RULES = (box, ship_mmsi, period, radius)
VESSEL_RULES = (mobile_type, nav_status, min_speed, ship_type, vessel_name)
ALL_RULES = AREA_RULES + VESSEL_RULES


def period_bounds(study: Study) -> tuple[Column, Column]:
    """Return the inclusive start and exclusive end of the study period."""
    return day_start(study.period.first), add_seconds(
        day_start(study.period.last), SECONDS_PER_DAY
    )


def passes_rules(rules: Iterable[Rule], study: Study = DEFAULT_STUDY) -> Column:
    """Return whether a ping passes all the given rules."""
    return all_of(rule(study) for rule in rules)


def evaluate_rules(study: Study = DEFAULT_STUDY) -> dict[Rule, Column]:
    """Return a non-null pass/fail column for each of the nine rules."""
    return {rule: holds(rule(study)) for rule in ALL_RULES}


def is_service_craft(study: Study = DEFAULT_STUDY) -> Column:
    """Return whether a ping's ship type or vessel name identifies a service craft."""
    return ~(ship_type(study) & vessel_name(study))


def screen_messages(
    messages: DataFrame, study: Study = DEFAULT_STUDY, rules: Iterable[Rule] = ALL_RULES
) -> DataFrame:
    """Convert raw messages to pings, keeping those that pass the rules.

    Every rule except `period` is applied to the raw columns before timestamp parsing, which also
    allows predicate pushdown for the non-keyword rules.
    """
    rules = list(rules)
    keyword_rules = [rule for rule in rules if rule in (ship_type, vessel_name)]
    pushdown_rules = [
        rule for rule in rules if rule is not period and rule not in keyword_rules
    ]
    flagged = with_columns_no_pushdown(
        messages.filter(passes_rules(pushdown_rules, study)),
        {"_passes": passes_rules(keyword_rules, study)},
    )
    pings = to_pings(flagged.filter("_passes").drop("_passes"))
    return pings.filter(period(study)) if period in rules else pings
