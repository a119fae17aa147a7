"""Extract missing days in a data folder that contains a mix of CSV files and zip archives.

A file's day is parsed from its name. Days that already have a CSV file are skipped, and nothing is
downloaded or deleted. A small journal in the folder tracks when each day's extraction starts and
finishes, so that a restart can distinguish partially extracted days from complete ones.
"""

import logging
import posixpath
import re
import shutil
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, DayRange
from searoom.sources.archives import (
    BLOCK_BYTES,
    Inspection,
    inspect_archives,
    open_members,
)
from searoom.storage.folders import Folder
from searoom.storage.named_files import TaskFolder, for_each_task, source_file_name

logger = logging.getLogger(__name__)

SKIPPED = "skipped"
EXTRACTED = "extracted"
MISSING = "missing"

_DAY_PATTERN = r"\d{4}-\d\d-\d\d"
_JOURNAL_NAME = "_unpacking"


@dataclass(frozen=True)
class UnpackResult:
    """The per-day outcomes of an extraction run, and the archives that it could not read."""

    folder: Folder
    outcomes: dict[date, str]
    bad_archives: Counter[str]
    unreadable: DataFrame

    def remarks(self) -> list[str]:
        """Return two summary lines for operators: missing days, and unreadable archive counts per day."""
        missing = [
            str(day) for day, outcome in self.outcomes.items() if outcome == MISSING
        ]
        unreadable = [
            f"{count} of {day}" for day, count in sorted(self.bad_archives.items())
        ]
        return [
            f"Missing days: {', '.join(missing) or 'none'}",
            f"Unreadable archives: {', '.join(unreadable) or 'none'}",
        ]

    def by_day(self) -> DataFrame:
        """Return each day's outcome and its file, line and bad archive counts. Counting lines scans the files."""
        spark = self.folder.spark
        file_counts = Counter(
            map(_parse_day, TaskFolder.of(self.folder).file_names(".csv"))
        )
        rows = [
            {
                "file_day": day,
                "outcome": outcome,
                "csv_files": file_counts[str(day)],
                "bad_archives": self.bad_archives[str(day)],
            }
            for day, outcome in self.outcomes.items()
        ]
        line_counts = (
            spark.read.text(self.folder.path, lineSep="\n", pathGlobFilter="*.csv")
            .groupBy(source_file_name().alias("file_name"))
            .count()
            .groupBy(_day_column("file_name").try_cast("date").alias("file_day"))
            .agg(F.sum("count").alias("csv_lines"))
        )
        return (
            spark.createDataFrame(pa.Table.from_pylist(rows))
            .join(line_counts, "file_day", "left")
            .fillna({"csv_lines": 0})
            .select("file_day", "outcome", "csv_files", "csv_lines", "bad_archives")
        )


def unpack_missing_days(
    spark: SparkSession, path: str, days: DayRange = DEFAULT_STUDY.period
) -> UnpackResult:
    """Extract the readable archives for days in the range that have no CSV file or are partially extracted."""
    folder = Folder(spark, path)
    task_folder = TaskFolder.of(folder)
    journal = _Journal(folder / _JOURNAL_NAME)
    complete_days = (
        set(map(_parse_day, task_folder.file_names(".csv"))) - journal.unfinished()
    )
    pending_days = {str(day) for day in days.days()} - complete_days
    archives = task_folder.file_names(".zip")
    if undated := [name for name in archives if not _parse_day(name)]:
        logger.warning(
            "Archives without a day in their name are only read when named as input: %s",
            undated,
        )
    archives = [name for name in archives if _parse_day(name) in pending_days]

    inspection = inspect_archives(folder, archives)
    unreadable_counts = Counter(
        dict(
            inspection.unreadable.groupBy(_day_column("archive_name")).count().collect()
        )
    )
    extractable_days = set(Counter(map(_parse_day, archives)) - unreadable_counts)
    if extractable_days:
        journal.record(journal.unfinished() | extractable_days)
        _extract(inspection)
        journal.record(journal.unfinished() - extractable_days)

    def get_outcome(day: str) -> str:
        return (
            SKIPPED
            if day in complete_days
            else EXTRACTED if day in extractable_days else MISSING
        )

    outcomes = {day: get_outcome(str(day)) for day in days.days()}
    result = UnpackResult(folder, outcomes, unreadable_counts, inspection.unreadable)
    logger.info("Completed %s. %s. %s.", folder.path, *result.remarks())
    return result


class _Journal:
    """An append-only log of numbered entries. The latest lists the days with an unfinished extraction."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def unfinished(self) -> set[str]:
        entries = self._entries()
        return set(self._folder.read_text(entries[-1]).split()) if entries else set()

    def record(self, unfinished_days: set[str]) -> None:
        self._folder.create_text(
            f"{len(self._entries()):08d}.txt", "\n".join(sorted(unfinished_days))
        )

    def _entries(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".txt")]


def _extract(inspection: Inspection) -> None:
    """Extract each member into its archive's folder, skipping files written by an earlier attempt."""
    folder = inspection.folder

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for member, stream in open_members(folder, batches):
            name = _extracted_name(
                member["archive_name"], member["member_no"], member["member_name"]
            )
            if not folder.has(name):
                with folder.create(name) as file:
                    shutil.copyfileobj(stream, file, BLOCK_BYTES)

    for_each_task(inspection.members, extract_partition)


def _extracted_name(archive_name: str, member_no: int, member_name: str) -> str:
    """Build an output file name that includes the archive's day and is unique across archives."""
    stem = archive_name.removesuffix(".zip")
    if member_no == 0 and member_name == f"{stem}.csv":
        return member_name
    return f"{stem}.{member_no}." + re.sub(
        r"[^\w.-]", "_", posixpath.basename(member_name)
    )


def _parse_day(file_name: str) -> str | None:
    match = re.search(_DAY_PATTERN, file_name, re.ASCII)
    return match and match[0]


def _day_column(file_name: str) -> Column:
    return F.regexp_extract(file_name, _DAY_PATTERN, 0)
