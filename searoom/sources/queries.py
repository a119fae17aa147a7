"""Predefined ingestion jobs for a dataset's raw files.

Jobs that persist tables write them to `output`, which defaults to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from searoom.sources.archives import RECORD_TABLE, ingest_archives
from searoom.sources.csv_files import read_csv
from searoom.sources.data_folder import unpack_missing_days
from searoom.sources.quarantine import QUARANTINE_TABLE, validate_lines
from searoom.sources.restore import restore_data_folder
from searoom.sources.tables import read_table
from searoom.storage.scratch import scratch_folder
from searoom.storage.store import Store


def ais_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV files as typed records, dropping headers, blank lines and malformed lines."""
    return read_csv(spark, restore_data_folder(spark, data_dir, archives=False))


def ais_zip_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archives into a records table and return it. Unreadable archives are listed in a separate table."""
    store = Store(spark, output or scratch_folder(spark, "records"))
    ingest_archives(spark, restore_data_folder(spark, data_dir, csv_files=False), store)
    return store.read(RECORD_TABLE)


def acquire_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the missing days of the study month and return a per-day summary."""
    return unpack_missing_days(spark, restore_data_folder(spark, data_dir)).by_day()


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid CSV lines as pings and return the quarantined lines with their rejection reasons."""
    store = Store(spark, output or scratch_folder(spark, "validated"))
    validate_lines(
        read_table(spark, data_dir, "ais_csv_lines"), store, load_id=data_dir
    )
    return store.read(QUARANTINE_TABLE)
