"""Read zipped daily CSV files. Spark has no zip codec, so tasks decompress them as streams.

An archive is valid only if all its members decompress fully with correct checksums, so it is read
twice: once for validation and once for its content. Both passes distribute the members across tasks,
and neither loads a whole member into memory.
"""

import io
import lzma
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import IO
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searoom.sources.csv_files import parse_lines
from searoom.storage.folders import Folder
from searoom.storage.named_files import TaskFolder
from searoom.storage.scratch import materialize
from searoom.storage.store import Store

RECORD_TABLE = "records"
UNREADABLE_TABLE = "unreadable_archives"

BLOCK_BYTES = 4 << 20
# Members are not splittable. If any exceeds this size, the text is rebalanced before parsing.
LARGE_MEMBER_BYTES = 256 << 20

# Errors that zipfile raises for corrupt or encrypted archives and unsupported compression methods.
_CORRUPTION_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    RuntimeError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"

_INSPECTION_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("reason", pa.string()),
        ("member_no", pa.int32()),
        ("member_name", pa.string()),
        ("member_bytes", pa.int64()),
    ]
)


@dataclass(frozen=True)
class Inspection:
    """Validation result: the CSV `members` of valid archives, and the `unreadable` archives with a reason."""

    folder: TaskFolder
    members: DataFrame
    unreadable: DataFrame


def inspect_archives(folder: Folder, names: Sequence[str] | None = None) -> Inspection:
    """Validate the named archives in a folder (all by default), checking their members in parallel."""
    spark = folder.spark
    source = TaskFolder.of(folder)
    names = source.file_names(".zip") if names is None else names
    num_partitions = spark.sparkContext.defaultParallelism

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for name in batch["name"].to_pylist()
                for row in _list_members(source, name)
            ]
            yield pa.RecordBatch.from_pylist(rows, _INSPECTION_SCHEMA)

    def validate_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for member, archive in _iter_members_with_archive(
                source, (row for row in rows if not row["reason"])
            ):
                # zipfile only verifies the checksum once a member has been read to the end.
                with _capture_corruption(member), archive.open(
                    archive.infolist()[member["member_no"]]
                ) as stream:
                    while stream.read(BLOCK_BYTES):
                        pass
            yield pa.RecordBatch.from_pylist(rows, _INSPECTION_SCHEMA)

    archives = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    schema = from_arrow_schema(_INSPECTION_SCHEMA)
    all_members = _repartition_members(
        archives.mapInArrow(list_members, schema), num_partitions
    )
    validated = materialize(
        all_members.mapInArrow(validate_members, schema), "archives"
    )
    corrupt = validated.where(F.col("reason").isNotNull())
    members = validated.where(F.col("member_name").endswith(".csv")).drop("reason")
    return Inspection(
        source,
        members=_repartition_members(
            members.join(corrupt.select("archive_name"), "archive_name", "left_anti"),
            num_partitions,
        ),
        unreadable=corrupt.groupBy("archive_name").agg(F.min("reason").alias("reason")),
    )


def open_members(
    source: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, IO[bytes]]]:
    """Yield each row of `Inspection.members` with an open stream of its content. Runs on executors."""
    for member, archive in _iter_members_with_archive(
        source, (row for batch in batches for row in batch.to_pylist())
    ):
        with archive.open(archive.infolist()[member["member_no"]]) as stream:
            yield member, stream


def read_members(
    inspection: Inspection, large_member_bytes: int = LARGE_MEMBER_BYTES
) -> DataFrame:
    """Read all valid CSV members as typed records, with their archive_name and member_name."""
    source = inspection.folder
    metadata_cols = ["archive_name", "member_name"]

    def decompress_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for member, stream in open_members(source, batches):
            stream.readline()
            while block := stream.read(BLOCK_BYTES) + stream.readline():
                text = block.decode(errors="replace")
                yield pa.record_batch(
                    {**{name: [member[name]] for name in metadata_cols}, "text": [text]}
                )

    blocks = inspection.members.mapInArrow(
        decompress_members, "archive_name string, member_name string, text string"
    )
    if not inspection.members.where(
        F.col("member_bytes") > large_member_bytes
    ).isEmpty():
        blocks = blocks.hint("rebalance")
    lines = blocks.select(
        *metadata_cols, F.explode(F.split("text", "\n")).alias("line_text")
    )
    return parse_lines(lines, metadata_cols)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read one archive as typed records, regardless of its file name. Raise BadZipFile if it is unreadable."""
    folder, name = posixpath.split(Folder(spark, path).path)
    inspection = inspect_archives(Folder(spark, folder), [name])
    if failure := inspection.unreadable.first():
        raise BadZipFile(f"{path} is unreadable: {failure.reason}")
    return read_members(inspection)


def ingest_archives(spark: SparkSession, folder: str, store: Store) -> None:
    """Ingest a folder's archives, overwriting the store's tables of records and unreadable archives."""
    inspection = inspect_archives(Folder(spark, folder))
    with store.load(folder) as txn:
        txn.replace(RECORD_TABLE, read_members(inspection))
        txn.replace(UNREADABLE_TABLE, inspection.unreadable)


def _repartition_members(members: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition members evenly and sort them so that a task opens each archive only once."""
    return members.repartition(num_partitions).sortWithinPartitions(
        "archive_name", "member_no"
    )


def _list_members(source: TaskFolder, name: str) -> list[dict]:
    """Return one row per archive member, or a single error row if the central directory is unreadable."""
    row = {"archive_name": name}
    with source.open(name) as file, _capture_corruption(row), _open_archive(
        file
    ) as archive:
        members = archive.infolist()
        if not all(0 <= member.header_offset < file.size() for member in members):
            raise BadZipFile("A member starts outside the file")
        return [
            row
            | {
                "member_no": index,
                "member_name": member.filename,
                "member_bytes": member.file_size,
            }
            for index, member in enumerate(members)
        ]
    return [row]


def _iter_members_with_archive(
    source: TaskFolder, members: Iterator[dict]
) -> Iterator[tuple[dict, ZipFile]]:
    for name, archive_members in groupby(members, itemgetter("archive_name")):
        with source.open(name) as file, _open_archive(file) as archive:
            yield from ((member, archive) for member in archive_members)


def _open_archive(file: pa.NativeFile) -> ZipFile:
    # In a tiny archive, zipfile seeks before the start of the file, which Arrow files do not allow.
    return ZipFile(io.BytesIO(file.read()) if file.size() < BLOCK_BYTES else file)


@contextmanager
def _capture_corruption(row: dict) -> Iterator[None]:
    """Catch corruption errors and record them as the row's reason. Storage errors still fail the task."""
    try:
        yield
    except (*_CORRUPTION_ERRORS, OSError) as error:
        if isinstance(error, OSError) and str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        row["reason"] = f"{type(error).__name__}: {error}"
