"""Classify service craft, such as pilot boats and tugs, by movement and size.

The model is trained on vessels that declare a type, and also scores those that do not. Vessel name,
type and ID are never used as features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, SOG_NOT_AVAILABLE, Study
from searoom.feed import screening
from searoom.feed.identity import get_most_frequent_value
from searoom.functions.clock import SECONDS_PER_MINUTE, time_bucket
from searoom.functions.columns import finite_or_null, holds
from searoom.functions.geo import is_located
from searoom.models.forests import Forest, evaluate_classifier, feature_array
from searoom.models.quality import report_metrics
from searoom.storage.publishing import publishing
from searoom.storage.scratch import materialize

SERVICE, OTHER = "service", "other"

# The type that transponders send when none was entered.
UNDEFINED_SHIP_TYPE = "Undefined"
# One in this many vessels is held out for testing, selected by MMSI.
TEST_SPLIT_MODULUS = 5

_TIME_BUCKET_S = 10 * SECONDS_PER_MINUTE
_SPEED_THRESHOLDS = (0.5, 3, 6, 10, 15, 20)
_STATUSES = (
    "Under way using engine",
    "Engaged in fishing",
    "Restricted maneuverability",
)


def classify_vessels(
    pings: DataFrame, output: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train on ships with a declared type, save the model, and compute a service_score for every ship."""
    ships = pings.filter(screening.ship_mmsi(study))
    labels = get_most_frequent_value(
        ships.filter(F.col("ship_type") != UNDEFINED_SHIP_TYPE), "ship_type"
    ).select(
        "mmsi",
        F.when(screening.ship_type(study), OTHER).otherwise(SERVICE).alias("label"),
    )
    is_test = F.col("mmsi") % TEST_SPLIT_MODULUS == 0
    has_label = F.col("label").isNotNull()
    vessels = materialize(
        vessel_features(ships, study).join(labels, "mmsi", "left"), "vessels"
    )
    with publishing(pings.sparkSession, output) as model_dir:
        Forest.train(vessels.filter(has_label & ~is_test), fallback=OTHER).save(
            model_dir
        )
        scored = Forest.load(model_dir).score(vessels, SERVICE)
        report_metrics(
            model_dir, evaluate_classifier(scored.filter(has_label & is_test), SERVICE)
        )
    return scored.select(
        "mmsi",
        (F.col("label") == SERVICE).alias("declared_service"),
        is_test.alias("is_test"),
        F.col("score").alias("service_score"),
    )


def vessel_features(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build size and movement features per MMSI, weighting ten-minute buckets equally regardless of ping count."""
    sog = F.when(F.col("sog") != SOG_NOT_AVAILABLE, F.col("sog"))
    course = F.radians(F.when(F.col("cog").between(0, 359.99), F.col("cog")))
    dimensions = {
        name: F.when(finite_or_null(name) > 0, F.col(name))
        for name in ("length_m", "width_m")
    }
    indicators = [
        *(holds(sog < threshold) for threshold in _SPEED_THRESHOLDS),
        *(holds(F.col("nav_status") == status) for status in _STATUSES),
        ~screening.nav_status(study),
    ]
    metric_aggs = {
        "sog": F.avg(sog),
        "sog_spread": F.stddev_pop(sog),
        "steadiness": F.hypot(F.avg(F.sin(course)), F.avg(F.cos(course))),
        "pings": F.count("*"),
        **{name: F.max(expr) for name, expr in dimensions.items()},
        **{
            f"share_{index}": F.avg(indicator.cast("int"))
            for index, indicator in enumerate(indicators)
        },
    }
    position_aggs = {
        name: F.avg(F.when(is_located(), F.col(name))) for name in ("lat", "lon")
    }
    bucket_stats = pings.groupBy("mmsi", time_bucket("ts", _TIME_BUCKET_S)).agg(
        *(expr.alias(name) for name, expr in {**metric_aggs, **position_aggs}.items())
    )
    features = [
        *(F.avg(name) for name in metric_aggs),
        *(F.stddev_pop(name) for name in (*position_aggs, "sog")),
        F.max("sog"),
        F.try_divide(F.avg("length_m"), F.avg("width_m")),
        F.count("*"),
    ]
    return bucket_stats.groupBy("mmsi").agg(feature_array(features))
