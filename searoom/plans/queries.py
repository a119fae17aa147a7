"""Predefined queries that run the full detection on a dataset with the default study configuration.

Queries that publish files write them to `output`, or to a scratch folder if none is given.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, DayRange
from searoom.incremental.ping_tables import merge_deliveries
from searoom.plans import backtest, dossier, funnel, jobs, sensitivity, wider
from searoom.plans.detection import Detection
from searoom.sources.restore import restore_data_folder, restore_monthly_archive
from searoom.sources.tables import read_messages, read_table
from searoom.storage.scratch import materialize, scratch_folder
from searoom.storage.store import Store


def _december_range(first_day: int, last_day: int) -> DayRange:
    return DayRange(date(2021, 12, first_day), date(2021, 12, last_day))


NESTED_PERIODS = (
    _december_range(13, 13),
    _december_range(10, 15),
    _december_range(1, 31),
)
HALF_MONTHS = (_december_range(1, 15), _december_range(16, 31))


def collision_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the two moving ships that came closest and publish their report, tracks and map features."""
    output = output or scratch_folder(spark, "collision")
    return jobs.detect_collision(
        read_messages(spark, data_dir), output
    ).encounters.drop("pair_rank")


def collision_detection_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run collision detection on the dataset's raw daily CSV files."""
    folder = restore_data_folder(spark, data_dir, archives=False)
    output = output or scratch_folder(spark, "collision")
    return jobs.detect_in_files(spark, folder, output).encounters.drop("pair_rank")


def acquire_and_detect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all encounters in a folder where some daily files are still zipped, and publish the closest."""
    folder = restore_data_folder(spark, data_dir)
    return jobs.unpack_and_detect(
        spark, folder, output or scratch_folder(spark, "collision")
    ).encounters


def detect_from_monthly_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all encounters directly from the monthly zip of daily CSV files, and publish the closest."""
    archive = restore_monthly_archive(
        spark, data_dir, f"ais-{DEFAULT_STUDY.period.first:%Y-%m}.zip"
    )
    return jobs.detect_in_archive(
        spark, archive, output or scratch_folder(spark, "collision")
    ).encounters


def detect_periods_from_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[DayRange] = NESTED_PERIODS,
) -> DataFrame:
    """Write all pings once, partitioned by report day, then rank each period's encounters from that table."""
    output = output or scratch_folder(spark, "studies")
    store = Store(spark, f"{output}/pings")
    study_dfs = []
    merge_deliveries(read_messages(spark, data_dir), store)
    for study_no, period in enumerate(periods, start=1):
        result = jobs.detect_in_store(
            store, f"{output}/study-{study_no}", replace(DEFAULT_STUDY, period=period)
        )
        study_dfs.append(
            result.encounters.select(F.lit(study_no).alias("study_no"), "*")
        )
    return reduce(DataFrame.union, study_dfs)


def publish_detection_result(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[DayRange] = HALF_MONTHS,
) -> DataFrame:
    """Publish each period to the same folder in turn, listing the visible files after each run."""
    output = output or scratch_folder(spark, "collision")
    run_dfs = []
    for run_no, period in enumerate(periods, start=1):
        jobs.detect_collision(
            read_messages(spark, data_dir),
            output,
            replace(DEFAULT_STUDY, period=period),
        )
        published_files = jobs.describe_result(spark, output).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        run_dfs.append(materialize(published_files, "published"))
    return reduce(DataFrame.union, run_dfs)


def detection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analyst-reviewed encounter with its detection rank or the stage that drops it."""
    reviews = read_table(spark, data_dir, "encounter_reviews")
    traced_reviews = materialize(
        backtest.trace_reviews(read_messages(spark, data_dir), reviews), "backtest"
    )
    backtest.report_outcomes(traced_reviews)
    return traced_reviews


def incident_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suspected collisions by impact indicators: hull contact, signal loss, speed loss and rescue response."""
    return dossier.incident_dossiers(read_messages(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and vessels remaining after each of the nine detection stages."""
    return funnel.count_stages(read_messages(spark, data_dir))


def multi_area_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest encounter per study area in a single pass over the messages."""
    areas = read_table(spark, data_dir, "study_areas")
    return wider.closest_per_area(read_messages(spark, data_dir), areas)


def worldwide_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying encounters for the whole feed, including polar waters and the antimeridian."""
    encounters = wider.detect_worldwide(read_messages(spark, data_dir)).encounters
    return encounters.drop("ts_a", "ts_b", "gap_s")


def close_operations_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all close pairs, including those normally screened out, as routine operations or unexplained."""
    return wider.catalogue_close_operations(read_messages(spark, data_dir))


def vessel_level_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank qualifying pairs, excluding service craft missed by ping-level screening."""
    return wider.rerank_without_service_craft(read_messages(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter count and closest pair for each of 72 pair threshold combinations."""
    return sensitivity.sweep_thresholds(Detection.of_data_set(spark, data_dir).tracks)


def filter_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection results with each rule disabled in turn."""
    return sensitivity.ablate_rules(read_messages(spark, data_dir))


def false_positive_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pairs under progressively stricter rules, showing what each step removes."""
    return sensitivity.replay_refinement(read_messages(spark, data_dir))
