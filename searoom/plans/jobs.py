"""End-to-end jobs that turn messages, raw files or stored pings into a published result.

Each job overwrites the previous run's files in its output folder:

    result.txt                the report on the closest encounter and the path of its map
    collision_map.geojson     both tracks, their endpoints and the incident point
    trajectory_<mmsi>.csv     the track of each of the two vessels
    _summary.txt              remarks on the input, the counts of pings, frames and pairs, and the result

If no pair qualifies, both text files say so and no map or track files are written.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, UNKNOWN, Study
from searoom.encounters.pairs import PAIR_KEY
from searoom.exports import maps, reports, track_files
from searoom.feed.screening import ALL_RULES, passes_rules, screen_messages
from searoom.functions.clock import add_seconds
from searoom.functions.columns import total
from searoom.incremental.ping_tables import read_report_days
from searoom.operators.counting import Counters
from searoom.operators.ranking import with_rank
from searoom.plans.detection import Detection
from searoom.sources.archives import read_archive
from searoom.sources.csv_files import read_csv
from searoom.sources.data_folder import unpack_missing_days
from searoom.storage.folders import Folder
from searoom.storage.named_files import source_file_name
from searoom.storage.publishing import publishing
from searoom.storage.scratch import materialize
from searoom.storage.store import Store
from searoom.tracks.steps import TRACK_COLUMNS

logger = logging.getLogger(__name__)

RESULT_FILE = "result.txt"
MAP_FILE = "collision_map.geojson"
SUMMARY_FILE = "_summary.txt"
NO_ENCOUNTER_MESSAGE = "No pair of vessels qualifies."

_MAP_LINE_PREFIX = "\nMap: "


@dataclass(frozen=True)
class DetectionResult:
    """The result of a detection run: ranked encounters, summary text and output folder."""

    encounters: DataFrame
    summary: str
    folder: str


def detect_collision(
    messages: DataFrame, output: str, study: Study = DEFAULT_STUDY
) -> DetectionResult:
    """Find the closest qualifying encounter in raw messages."""
    return detect(screen_messages(messages, study), output, study)


def detect_in_files(
    spark: SparkSession, path: str, output: str, study: Study = DEFAULT_STUDY
) -> DetectionResult:
    """Find the closest qualifying encounter in a raw CSV file or a folder of CSV files."""
    return detect_collision(read_csv(spark, path), output, study)


def unpack_and_detect(
    spark: SparkSession, folder: str, output: str, study: Study = DEFAULT_STUDY
) -> DetectionResult:
    """Extract any daily CSV files missing from the study period, then rank all encounters."""
    unpack_result = unpack_missing_days(spark, folder, study.period)
    return detect(
        screen_messages(read_csv(spark, folder), study),
        output,
        study,
        rank_all=True,
        remarks=unpack_result.remarks(),
    )


def detect_in_archive(
    spark: SparkSession, path: str, output: str, study: Study = DEFAULT_STUDY
) -> DetectionResult:
    """Rank all encounters in a zip of CSV files, such as a monthly archive. Raises if it is unreadable."""
    return detect(
        screen_messages(read_archive(spark, path), study), output, study, rank_all=True
    )


def detect_in_store(
    store: Store, output: str, study: Study = DEFAULT_STUDY
) -> DetectionResult:
    """Rank all encounters in a ping table partitioned by report day, reading only the study period."""
    pings = read_report_days(store, study.period)
    return detect(
        pings.filter(passes_rules(ALL_RULES, study)), output, study, rank_all=True
    )


def detect(
    pings: DataFrame,
    output: str,
    study: Study = DEFAULT_STUDY,
    rank_all: bool = False,
    remarks: Sequence[str] = (),
) -> DetectionResult:
    """Find and publish the closest qualifying encounter in screened pings.

    The result contains that encounter, or all encounters with `rank_all`. `remarks` are prepended to the summary.
    """
    spark = pings.sparkSession
    ping_counters = Counters(pings=F.count("*"))
    pair_counters = Counters(frames=total("frames"), qualifying=F.count_if("qualifies"))
    # Materialize once so the vessel name lookup does not parse the raw input again.
    pings = materialize(
        ping_counters.watch(pings.select(*TRACK_COLUMNS, "vessel_name")), "screened"
    )
    detection = Detection(pings, study)
    selected_pairs = pair_counters.watch(detection.pairs).filter("qualifies")
    selected_pairs = materialize(
        (
            selected_pairs
            if rank_all
            else selected_pairs.orderBy("min_dist_m", *PAIR_KEY).limit(1)
        ),
        "pairs",
    )

    encounters = detection.with_names(
        detection.closest_moments(selected_pairs), among=selected_pairs
    )
    if rank_all:
        ranked = with_rank(encounters, ["dist_m", *PAIR_KEY], "pair_rank")
        closest = spark.createDataFrame(
            ranked.filter(F.col("pair_rank") == 1).toArrow()
        )
    else:
        ranked = closest = spark.createDataFrame(
            encounters.withColumn("pair_rank", F.lit(1).cast("long")).toArrow()
        )

    root = Folder(spark, output)
    report = (
        reports.with_report_text(closest)
        .withColumn("moment_us", F.unix_micros("moment_ts"))
        .first()
    )
    result_text = (
        f"{report.report_text}{_MAP_LINE_PREFIX}{root.plain_path}/{MAP_FILE}"
        if report
        else NO_ENCOUNTER_MESSAGE
    )
    count_lines = [
        f"Screened pings: {ping_counters['pings']}",
        f"Close frames: {pair_counters['frames']}",
        f"Qualifying pairs: {pair_counters['qualifying']}",
    ]
    summary = "\n".join([*remarks, *count_lines, result_text])
    with publishing(spark, output) as folder:
        folder.create_text(RESULT_FILE, result_text + "\n")
        folder.create_text(SUMMARY_FILE, summary + "\n")
        if report:
            tracks = _get_encounter_tracks(report, detection)
            track_files.write_track_files(
                tracks, folder, F.format_string("trajectory_%d.csv", "mmsi")
            )
            maps.write_maps(
                maps.build_map_features(closest, tracks).coalesce(1),
                folder,
                F.lit(MAP_FILE),
            )
    logger.info("Published to %s\n%s", root.plain_path, summary)
    return DetectionResult(_format_ranking(ranked, study), summary, root.plain_path)


def describe_result(spark: SparkSession, output: str) -> DataFrame:
    """List each file visible to Spark in an output folder, with its record count or report text."""
    files = spark.read.text(output, wholetext=True, recursiveFileLookup=True)
    file_name = source_file_name()
    text = F.col("value")
    feature_count = F.json_array_length(F.get_json_object(text, "$.features"))
    record_count = F.when(file_name == MAP_FILE, feature_count).when(
        file_name.endswith(".csv"), F.regexp_count(text, F.lit("\n")) - 1
    )
    report_parts = F.when(
        (file_name == RESULT_FILE) & text.contains(_MAP_LINE_PREFIX),
        F.split(text, rf"{_MAP_LINE_PREFIX}(?=[^\n]*\n\z)"),
    )
    return files.select(
        file_name.alias("file_name"),
        record_count.cast("long").alias("records"),
        report_parts[0].alias("report_text"),
        F.regexp_extract(report_parts[1], r"([^/]*)\n", 1).alias("map_file"),
    )


def _get_encounter_tracks(encounter: Row, detection: Detection) -> DataFrame:
    """Return the tracks around one encounter, using literal filters instead of a join for predicate pushdown."""
    encounter_ts = F.timestamp_micros(F.lit(encounter.moment_us))
    half_window_s = detection.study.track_reach_s
    in_window = F.col("ts").between(
        add_seconds(encounter_ts, -half_window_s),
        add_seconds(encounter_ts, half_window_s),
    )
    side = F.when(F.col("mmsi") == encounter.mmsi_a, "a").otherwise("b")
    tracks = detection.tracks.filter(
        F.col("mmsi").isin(encounter.mmsi_a, encounter.mmsi_b) & in_window
    )
    return tracks.withColumns(
        {name: F.lit(encounter[name]) for name in PAIR_KEY} | {"side": side}
    )


def _format_ranking(ranked: DataFrame, study: Study) -> DataFrame:
    return ranked.fillna(UNKNOWN, ["name_a", "name_b"]).select(
        *PAIR_KEY,
        "name_a",
        "name_b",
        "moment_ts",
        "lat_a",
        "lon_a",
        "lat_b",
        "lon_b",
        "dist_m",
        "close_minutes",
        (F.col("dist_m") < study.collision_m).alias("is_collision"),
        "pair_rank",
    )
