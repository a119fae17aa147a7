"""Parse raw AIS CSV. The 26 fields are mapped by position, and header names are ignored.

Files, streams and archives are all split into lines first and share one parser, so identical bytes produce
identical records. Lines end at a line feed, and a file's first line is always treated as its header. Spark's
CSV reader would also split on a lone carriage return, use the first non-blank line as the header, and
detect malformed lines only in the columns that remain after column pruning.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from searoom.operators.once import with_columns_no_pushdown
from searoom.sources.schema import RECORD_FIELDS
from searoom.storage.folders import Folder
from searoom.storage.named_files import (
    ANY_FILE_AGE,
    decoded_file_name,
    strip_carriage_return,
)

# A line is malformed if one of these is non-empty but fails to cast. Other fields become null on failure.
REQUIRED_FIELDS = ("mmsi", "lat", "lon", "sog")

# Matches a field and its trailing comma. Group 1 captures quoted content, group 2 unquoted content.
_FIELD_PATTERN = r'\G(?:"((?:[^"]|"")*+)"|([^,]*+)),'


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one file, or a folder's *.csv files, as typed records with their file_name."""
    pattern = "*.csv" if Folder(spark, path).exists() else None
    return _parse_file_records(
        spark.read.text(path, lineSep="\n", pathGlobFilter=pattern)
    )


def read_csv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream typed records from *.csv files as they arrive in a folder."""
    return _parse_file_records(
        spark.readStream.options(**ANY_FILE_AGE).text(
            folder, lineSep="\n", pathGlobFilter="*.csv"
        )
    )


def parse_lines(lines: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Parse line_text into typed records, keeping `metadata_cols` and dropping blank and malformed lines."""
    stripped = with_columns_no_pushdown(
        lines, {"line_text": strip_carriage_return("line_text")}
    )
    parsed = cast_fields(split_fields(stripped.filter(F.trim("line_text") != "")))
    return parsed.filter(F.col("malformed").isNull()).select(
        *metadata_cols, *RECORD_FIELDS
    )


def is_data_line() -> Column:
    """Return a predicate for numbered lines that are neither the header nor blank."""
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the 26 fields of line_text as string columns, null where empty. Extra fields are not split."""
    line = F.col("line_text")
    limit = len(RECORD_FIELDS) + 1
    # Lines never contain a line feed, so it is a safe replacement delimiter for lines with quoted fields.
    unquoted = F.replace(
        F.regexp_replace(F.concat(line, F.lit(",")), _FIELD_PATTERN, "$1$2\n"),
        F.lit('""'),
        F.lit('"'),
    )
    fields = F.when(line.contains('"'), F.split(unquoted, "\n", limit)).otherwise(
        F.split(line, ",", limit)
    )
    field_cols = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(RECORD_FIELDS)
    )
    return with_columns_no_pushdown(lines, {"fields": fields}).select(
        *lines.columns, *field_cols
    )


def cast_fields(df: DataFrame) -> DataFrame:
    """Cast fields to their schema types and set `malformed` to the first required field that fails, if any."""
    required_cols = {name: _cast_field(name) for name in REQUIRED_FIELDS}
    malformed = F.coalesce(
        *(
            F.when(F.col(name).isNotNull() & cast_col.isNull(), name)
            for name, cast_col in required_cols.items()
        )
    )
    optional_cols = {
        name: _cast_field(name) for name in RECORD_FIELDS if name not in required_cols
    }
    return with_columns_no_pushdown(
        df, {**required_cols, "malformed": malformed}
    ).withColumns(optional_cols)


def _cast_field(name: str) -> Column:
    """Cast a string field to its schema type, returning null if the cast fails."""
    raw_col = F.col(name)
    data_type = RECORD_FIELDS[name]
    if data_type == StringType():
        return raw_col
    if data_type == DoubleType():
        # A plain cast would also accept Java literals such as 1.5d, 1.5f and 0x1p3.
        return F.when(~raw_col.rlike("[dDfFxX]"), raw_col.try_cast(data_type))
    return raw_col.try_cast("int").cast(data_type)


def _parse_file_records(raw_df: DataFrame) -> DataFrame:
    is_first_block = F.col("_metadata.file_block_start") == 0
    lines = raw_df.select(
        "_metadata.file_name",
        F.col("value").alias("line_text"),
        F.when(is_first_block, F.xxhash64("_metadata.file_path"))
        .otherwise(0)
        .alias("opened_file"),
    )
    data_lines = lines.mapInArrow(
        _drop_first_lines, "file_name string, line_text string"
    )
    return parse_lines(
        data_lines.withColumn("file_name", decoded_file_name("file_name")),
        ["file_name"],
    )


def _drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's header. Text scans have no line numbers, and lag() would require a shuffle."""
    previous_hash = 0
    for batch in filter(len, batches):
        path_hashes = batch["opened_file"].to_numpy()
        is_header = (path_hashes != 0) & (
            np.diff(path_hashes, prepend=previous_hash) != 0
        )
        previous_hash = path_hashes[-1]
        lines = batch.drop_columns("opened_file")
        yield lines.filter(~is_header) if is_header.any() else lines
