"""Read and write files by exact name on executors, since Spark's writers cannot set output file names.

Python tasks have no Hadoop client, so they access shared storage through Arrow file systems.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searoom.storage.folders import Folder
from searoom.storage.scratch import materialize

# File stream options. By default, Spark skips a file that is copied in with a week-old modification time.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

_LINES_PER_WRITE = 10_000
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class TaskFolder:
    """A serializable handle to a folder on shared storage, for use in tasks."""

    files: fs.FileSystem
    path: str

    @classmethod
    def of(cls, folder: Folder) -> "TaskFolder":
        """Create a TaskFolder that points to the same location as a Hadoop-backed Folder."""
        scheme, _, location = folder.path.partition(":")
        if scheme == "file":
            return cls(fs.LocalFileSystem(), location)
        scheme = "s3" if scheme == "s3a" else scheme
        return cls(*fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}"))

    def file_names(self, suffix: str) -> list[str]:
        """Return the sorted file names that end in `suffix`, excluding files that Spark treats as hidden."""
        entries = self.files.get_file_info(fs.FileSelector(self.path))
        names = (entry.base_name for entry in entries if entry.is_file)
        return sorted(
            name for name in names if name.endswith(suffix) and name[0] not in "._"
        )

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        return self.files.get_file_info(self._path_of(name)).is_file

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.files.open_input_file(self._path_of(name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so a task can safely be retried."""
        target_path = self._path_of(name)
        temp_path = self._path_of(f".{uuid4().hex}.draft")
        with self.files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self.files.move(temp_path, target_path)

    def _path_of(self, name: str) -> str:
        if name != posixpath.basename(name):
            raise ValueError(f"{name!r} is not a bare file name")
        return f"{self.path}/{name}"


def source_file_name() -> Column:
    """Return the base name of each row's source file."""
    return decoded_file_name("_metadata.file_name")


def decoded_file_name(column: str) -> Column:
    """URL-decode a file name from scan metadata, preserving literal plus signs."""
    return F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B")))


def strip_carriage_return(column: str) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.when(
        F.col(column).endswith("\r"), F.left(column, F.length(column) - 1)
    ).otherwise(F.col(column))


def write_lines(
    lines: DataFrame, sort_cols: Sequence[str], folder: Folder, header: str = ""
) -> None:
    """Write line_text to one UTF-8 file per file_name, ordered by `sort_cols`.

    Spark sorts the lines and the task streams them out, so a file may be larger than memory.
    """
    target = TaskFolder.of(folder.create())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        rows = (row for names, texts in columns for row in zip(names, texts))
        for name, file_rows in groupby(rows, key=itemgetter(0)):
            file_lines = chain(
                [header] if header else [], map(itemgetter(1), file_rows)
            )
            with target.create(name) as stream:
                for chunk in batched(file_lines, _LINES_PER_WRITE):
                    stream.write(("\n".join(chunk) + "\n").encode())

    # File names tend to share a prefix, so sorting by their hash first is much faster.
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        F.hash("file_name"), "file_name", *sort_cols
    )
    for_each_task(sorted_lines.select("file_name", "line_text"), write_partition)


def for_each_task(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Run `action` on each partition, like foreachPartition but with Arrow batches. It must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder's files, as rows of file_name, line_no and line_text.

    Lines end in LF or CRLF. Large files are read in parallel blocks, and only the per-block line counts
    go through the per-file window.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        strip_carriage_return("value").alias("line_text"),
    )
    # Without coalescing, Spark starts a task for every few dozen files, however small they are.
    lines = lines.coalesce(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    lines = lines.withColumn("serial", F.monotonically_increasing_id())
    lines = materialize(lines, "lines")
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("size").over(cumulative_window) - F.col("last_serial")
        )
    )
    return lines.join(block_offsets, ["file_name", "block"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )
