"""Plain-text encounter reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import UNKNOWN
from searoom.functions.clock import format_utc
from searoom.storage.folders import Folder

# Seven-line report template. Spark's number formatting is locale-independent and rounds half up.
_REPORT_TEMPLATE = "\n".join(
    [
        "Vessel A: %s (MMSI %d)",
        "Vessel B: %s (MMSI %d)",
        "Collision time (UTC): %s",
        "Position A: (%.6f, %.6f)",
        "Position B: (%.6f, %.6f)",
        "Minimum distance: %.1f m",
        "Close-approach duration: %d minutes",
    ]
)


def with_report_text(encounters: DataFrame) -> DataFrame:
    """Add report_text to encounters that have vessel name columns, filling null names with UNKNOWN."""
    report_text = F.format_string(
        _REPORT_TEMPLATE,
        *("name_a", "mmsi_a", "name_b", "mmsi_b"),
        format_utc("moment_ts"),
        *("lat_a", "lon_a", "lat_b", "lon_b", "dist_m", "close_minutes"),
    )
    return encounters.fillna(UNKNOWN, ["name_a", "name_b"]).withColumn(
        "report_text", report_text
    )


def write_reports(reports: DataFrame, folder: Folder) -> None:
    """Write the reports as text files, sorted by pair_rank when read in file name order."""
    sorted_reports = reports.orderBy("pair_rank").select(
        F.concat("report_text", F.lit("\n"))
    )
    sorted_reports.write.text(folder.path)
