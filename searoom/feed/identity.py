"""Self-reported transmitter identity: vessel names, ship types and change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.operators.copies import collapse_duplicates
from searoom.operators.ranking import most_frequent
from searoom.operators.sequences import with_run_number, with_previous


def get_most_frequent_value(pings: DataFrame, field: str) -> DataFrame:
    """Return a field's most frequent non-null value per MMSI, with the copies and variants counts."""
    return most_frequent(collapse_duplicates(pings, ["mmsi", field]), ["mmsi"], field)


def build_name_history(pings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history: one version per consecutive run, valid until the next starts.

    Ties within a second resolve to the lexicographically smallest name. Reporting gaps and null names
    do not close a version.
    """
    names_by_second = (
        pings.filter(F.col("vessel_name").isNotNull())
        .groupBy("mmsi", "ts")
        .agg(F.min("vessel_name").alias("vessel_name"))
    )
    lagged = with_previous(names_by_second, ["mmsi"], ["ts"], ["vessel_name"])
    is_renamed = ~F.col("vessel_name").eqNullSafe(F.col("prev_vessel_name"))
    versioned = with_run_number(
        lagged.select(*names_by_second.columns, is_renamed.alias("is_renamed")),
        ["mmsi"],
        F.col("is_renamed"),
        "version_no",
    )
    # Emit each name change twice: once for its own version and once to close the previous version.
    closes_previous = F.col("is_renamed") & (F.col("version_no") > 1)
    exploded = versioned.withColumn(
        "back", F.explode(F.sequence(F.lit(0), closes_previous.cast("int")))
    )
    is_own_version = F.col("back") == 0
    return exploded.groupBy(
        "mmsi", (F.col("version_no") - F.col("back")).alias("version_no")
    ).agg(
        F.min(F.when(is_own_version, F.col("vessel_name"))).alias("vessel_name"),
        F.min("ts").alias("valid_from"),
        F.min(F.when(~is_own_version, F.col("ts"))).alias("valid_to"),
        F.count_if(is_own_version).alias("seconds_heard"),
    )
