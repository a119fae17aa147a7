"""One time-ordered CSV file per encounter and vessel, by default track_<mmsi_a>_<mmsi_b>_<mmsi>.csv."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.encounters.pairs import PAIR_KEY
from searoom.functions.clock import format_utc
from searoom.operators.copies import expand_duplicates
from searoom.storage.folders import Folder
from searoom.storage.named_files import read_lines, write_lines
from searoom.tracks.steps import TRACK_ORDER

_TRACK_KEY = (*PAIR_KEY, "mmsi")


def write_track_files(
    encounter_tracks: DataFrame, folder: Folder, file_name: Column | None = None
) -> None:
    """Write tracks as CSV with the header ts,lat,lon,sog and one line per ping, including duplicates."""
    file_name = (
        F.format_string("track_%d_%d_%d.csv", *_TRACK_KEY)
        if file_name is None
        else file_name
    )
    lines = expand_duplicates(encounter_tracks).select(
        file_name.alias("file_name"),
        F.concat_ws(",", format_utc("ts"), "lat", "lon", "sog").alias("line_text"),
        *TRACK_ORDER,
    )
    write_lines(lines, TRACK_ORDER, folder, header=",".join(TRACK_ORDER))


def read_track_files(folder: Folder) -> DataFrame:
    """Read the data rows of a folder of track CSVs, adding seq, the 1-based row number within each file."""
    lines = read_lines(folder.spark, folder.path).filter(F.col("line_no") > 1)
    name_parts = F.split(F.substring_index("file_name", ".", 1), "_")
    fields = F.split("line_text", ",")
    return lines.select(
        *(
            name_parts[index].cast("long").alias(name)
            for index, name in enumerate(_TRACK_KEY, start=1)
        ),
        (F.col("line_no") - 1).alias("seq"),
        F.concat(fields[0], F.lit("Z")).cast("timestamp").alias("ts"),
        *(
            fields[index].cast("double").alias(name)
            for index, name in enumerate(TRACK_ORDER[1:], start=1)
        ),
    )
