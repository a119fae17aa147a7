"""Restore a folder of raw delivery files from a dataset's tables."""

import shutil
from collections.abc import Iterator
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from searoom.sources.tables import read_table
from searoom.storage.folders import Folder
from searoom.storage.named_files import (
    TaskFolder,
    for_each_task,
    source_file_name,
    write_lines,
)
from searoom.storage.scratch import scratch_folder


def restore_csv_files(lines: DataFrame, folder: Folder) -> None:
    """Restore the original CSV files from rows of file_name, line_no and line_text."""
    write_lines(lines, ["line_no"], folder)


def restore_archives(archives: DataFrame, folder: Folder) -> None:
    """Restore the original zip files from rows of archive_name and zip_bytes."""
    target = TaskFolder.of(folder.create())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for name, content in zip(
                batch["archive_name"].to_pylist(), batch["zip_bytes"]
            ):
                with target.create(name) as file:
                    file.write(content.as_buffer())

    for_each_task(archives, write_partition)


def restore_data_folder(
    spark: SparkSession, data_dir: str, csv_files: bool = True, archives: bool = True
) -> str:
    """Restore the dataset's CSV files, archives or both to a new scratch folder and return its path."""
    folder = Folder(spark, scratch_folder(spark, "data"))
    if csv_files:
        restore_csv_files(read_table(spark, data_dir, "ais_csv_lines"), folder)
    if archives:
        restore_archives(read_table(spark, data_dir, "ais_archives"), folder)
    return folder.path


def restore_monthly_archive(spark: SparkSession, data_dir: str, name: str) -> str:
    """Zip all the dataset's CSV files in the monthly delivery format and return the archive's path.

    A zip is a single stream, so one task writes it block by block. It can still be read in parallel.
    """
    csv_folder = Folder(spark, restore_data_folder(spark, data_dir, archives=False))
    zip_folder = Folder(spark, scratch_folder(spark, "month"))
    source = TaskFolder.of(csv_folder)
    target = TaskFolder.of(zip_folder)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> None:
        with target.create(name) as file, ZipFile(
            file, "w", ZIP_DEFLATED, compresslevel=1
        ) as archive:
            archive.writestr(
                "readme.txt",
                "Daily AIS position reports as CSV files. All times are UTC.\n",
            )
            for member in (
                member
                for batch in batches
                for member in batch["name"].drop_null().to_pylist()
            ):
                with source.open(member) as src, archive.open(
                    member, "w", force_zip64=True
                ) as dst:
                    shutil.copyfileobj(src, dst)

    members = (
        spark.read.format("binaryFile")
        .load(csv_folder.path)
        .select(source_file_name().alias("name"))
    )
    # Empty partitions are skipped, so add a null row to write the archive even if there are no files.
    for_each_task(
        members.union(spark.sql("SELECT string(NULL)")).repartition(1), write_archive
    )
    return f"{zip_folder.path}/{name}"
