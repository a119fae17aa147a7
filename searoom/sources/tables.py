"""Readers for a dataset's Parquet tables, each stored as <data_dir>/<name>.parquet."""

from pyspark.sql import DataFrame, SparkSession

from searoom.sources.schema import MESSAGE_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the received AIS messages, including their delivery date."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data_dir}/ais_messages.parquet")
