"""Transactional Parquet tables, where each load commits atomically across all tables.

A load writes new folders next to the existing ones and then writes a small commit file that lists the
folders of each table. Readers therefore never see a partial load, and an interrupted load can safely
be retried. Files are never modified or deleted. Only one writer is supported at a time.

Unpartitioned tables are compacted on append, so their folder count, and with it the size of a commit
file, grows only logarithmically with the number of loads.

    <root>/<table>/write=<id>/[<column>=<day>/...]   data files
    <root>/_loads/<version>.json                     commit log: table state after each load
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searoom.storage.folders import Folder
from searoom.storage.scratch import scratch_scope

# Tables are partitioned by date only. A partition maps each partition column to its date.
Partition = dict[str, date]
PartitionFilter = Callable[[Partition], bool]
Merge = Callable[[DataFrame], DataFrame]

# Tiered compaction: this many folders, each covering the same number of appends, are rewritten as one.
FOLDERS_PER_COMPACTION = 16


def _all_partitions(partition: Partition) -> bool:
    return True


class Snapshot:
    """A point-in-time view of the tables in a store."""

    def __init__(self, root: Folder, state: dict) -> None:
        self._root = root
        self._state = state

    @property
    def version(self) -> int:
        """The number of loads committed so far."""
        return self._state["version"]

    def last_serial(self, load_id: str) -> int | None:
        """Return the latest serial recorded for `load_id`, or None if there is none."""
        return self._state["loads"].get(load_id)

    def partitions(self, table: str) -> list[Partition]:
        """List the non-empty partitions of a table."""
        return [_parse_partition(folder) for folder in self._folders(table)]

    def read(
        self,
        table: str,
        like: DataFrame | None = None,
        where: PartitionFilter = _all_partitions,
    ) -> DataFrame:
        """Read the partitions matching `where`. A missing table reads as empty with the schema of `like`, if given."""
        if table in self._state["tables"]:
            schema = StructType.fromJson(self._state["tables"][table]["schema"])
        elif like is not None:
            schema = like.schema
        else:
            raise FileNotFoundError(
                f"No table {table} has been loaded into {self._root.path}"
            )
        folders = [
            folder for folder in self._folders(table) if where(_parse_partition(folder))
        ]
        return self._scan(table, folders, schema)

    def _scan(
        self, table: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        base_path = f"{self._root.path}/{table}"
        reader = self._root.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _folders(self, table: str) -> list[str]:
        return self._state["tables"].get(table, {}).get("folders", [])


class Transaction(Snapshot):
    """An in-progress load. It reads its own writes, which are invisible to other readers until commit."""

    def record(self, load_id: str, serial: int) -> None:
        """Record a serial under `load_id`, to be read back with `last_serial`."""
        self._state["loads"][load_id] = serial

    def append(
        self,
        table: str,
        rows: DataFrame,
        by: Sequence[str] = (),
        merge: Merge | None = None,
    ) -> DataFrame:
        """Append rows to a table partitioned by the date columns `by`, and return them as stored.

        For a changelog table, which readers reduce to one row per key, `merge` does the same during compaction.
        """
        append_count = self._state["tables"].get(table, {}).get("appends", 0) + 1
        appended_df = self.replace(table, rows, by, where=lambda partition: False)
        metadata = self._state["tables"][table]
        metadata["appends"] = append_count
        while not by and append_count % FOLDERS_PER_COMPACTION == 0:
            recent_df = self._scan(
                table, metadata["folders"][-FOLDERS_PER_COMPACTION:], rows.schema
            )
            metadata["folders"][-FOLDERS_PER_COMPACTION:] = self._write(
                table, merge(recent_df) if merge else recent_df
            )
            append_count //= FOLDERS_PER_COMPACTION
        return appended_df

    def replace(
        self,
        table: str,
        rows: DataFrame,
        by: Sequence[str] = (),
        where: PartitionFilter = _all_partitions,
    ) -> DataFrame:
        """Overwrite the table, or only the partitions matching `where`, and return the rows as stored."""
        new_folders = self._write(table, rows, by)
        retained_folders = [
            folder
            for folder in self._folders(table)
            if not where(_parse_partition(folder))
        ]
        self._state["tables"][table] = {
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return self._scan(table, new_folders, rows.schema)

    def _write(self, table: str, rows: DataFrame, by: Sequence[str] = ()) -> list[str]:
        table_folder = self._root / table
        write_folder = f"write={uuid4().hex}"
        # Rebalance to avoid small files while still splitting a large partition across tasks.
        output_df = rows.hint("rebalance", *by) if by else rows
        output_df.write.partitionBy(*by).parquet(f"{table_folder.path}/{write_folder}")
        new_folders = [write_folder]
        for _ in by:
            new_folders = [
                f"{path}/{name}"
                for path in new_folders
                for name in table_folder.names(path)
                if "=" in name
            ]
        return new_folders


class Store:
    """A folder of transactional tables maintained by a single job."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = Folder(spark, root)
        self._log = self._root / "_loads"
        self.path = self._root.path

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        return Snapshot(self._root, self._latest_state())

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    def has_load(self, load_id: str, serial: int = 0) -> bool:
        """Return whether a load was committed. A stream's loads share an id and have increasing serials."""
        last_serial = self.snapshot().last_serial(load_id)
        return last_serial is not None and last_serial >= serial

    @contextmanager
    def load(self, *load_ids: str, serial: int = 0) -> Iterator[Transaction]:
        """Open a transaction that commits only if the `with` block exits without an error.

        The load is recorded under each of `load_ids`. Scratch tables created in the block are dropped on exit.
        """
        state = self._latest_state()
        with scratch_scope():
            yield Transaction(self._root, state)
        state["loads"] |= dict.fromkeys(load_ids, serial)
        state["version"] += 1
        self._log.create_text(_commit_file_name(state["version"]), json.dumps(state))

    def _latest_state(self) -> dict:
        # Versions are contiguous, so exponential search finds the latest without listing a large commit log.
        def is_missing(version: int) -> bool:
            return not self._log.has(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return {"version": 0, "loads": {}, "tables": {}}
        return json.loads(self._log.read_text(_commit_file_name(version)))


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition(folder: str) -> Partition:
    segments = (segment.split("=") for segment in folder.split("/")[1:])
    return {column: date.fromisoformat(day) for column, day in segments}
