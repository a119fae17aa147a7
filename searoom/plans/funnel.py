"""Row and vessel counts after each detection stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters.pairs import explode_by_vessel
from searoom.feed import screening
from searoom.feed.pings import with_report_time
from searoom.functions.columns import literal_rows, total
from searoom.plans.detection import Detection

STAGES = (
    "messages",
    "pings",
    "area_pings",
    "screened_pings",
    "clean_pings",
    "close_frames",
    "pair_minutes",
    "pairs",
    "qualifying_pairs",
)


def count_stages(messages: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return one row per stage with its stage_no, row_count and vessels."""
    is_ping = F.col("mmsi").isNotNull() & F.col("ts").isNotNull()
    in_area = screening.passes_rules(screening.AREA_RULES, study)
    screening_counts = (
        with_report_time(messages)
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_ping).alias("pings"),
            F.count_if(in_area).alias("area_pings"),
            F.count_if(
                in_area & screening.passes_rules(screening.VESSEL_RULES, study)
            ).alias("screened_pings"),
        )
    )
    detection = Detection.of_messages(messages, study)
    clean_counts = detection.tracks.groupBy("mmsi").agg(
        F.sum("copies").alias("clean_pings")
    )
    pair_counts = (
        explode_by_vessel(detection.pairs)
        .groupBy("mmsi")
        .agg(
            F.sum("frames").alias("close_frames"),
            F.sum("close_minutes").alias("pair_minutes"),
            F.count("*").alias("pairs"),
            F.count_if("qualifies").alias("qualifying_pairs"),
        )
    )
    return (
        _sum_stage_counts(screening_counts)
        .unionByName(_sum_stage_counts(clean_counts))
        .unionByName(_sum_stage_counts(pair_counts, vessels_per_row=2))
    )


def _sum_stage_counts(
    counts_by_vessel: DataFrame, vessels_per_row: int = 1
) -> DataFrame:
    """Aggregate a table of mmsi and one count column per stage into one row per stage.

    Pair rows are counted once for each vessel, so totals are divided by `vessels_per_row`.
    """

    def build_stage_row(stage: str) -> tuple[int, str, Column, Column]:
        row_count = F.call_function("div", total(stage), F.lit(vessels_per_row))
        vessel_count = F.count(F.when(F.col(stage) > 0, F.col("mmsi")))
        return STAGES.index(stage) + 1, stage, row_count, vessel_count

    column_names = ["stage_no", "stage", "row_count", "vessels"]
    return counts_by_vessel.select(
        literal_rows(
            column_names, map(build_stage_row, counts_by_vessel.drop("mmsi").columns)
        )
    )
