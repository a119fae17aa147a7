"""Helpers to read and write a data set's raw files independently of the library under test."""

import io
import zipfile
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.fleet import write_data_set


def unzip(content: bytes) -> dict[str, str] | None:
    """Return each member's text keyed by name, or None if the archive cannot be fully read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {name: archive.read(name).decode() for name in archive.namelist()}
    except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, ValueError):
        return None


def read_archive_members(data_dir: str) -> list[tuple[str, str, str]]:
    """Return (archive name, member name, text) for each CSV member, skipping unreadable archives."""
    members = []
    for row in pq.read_table(f"{data_dir}/ais_archives.parquet").to_pylist():
        text_by_member = unzip(row["zip_bytes"]) or {}
        members += [
            (row["archive_name"], *member)
            for member in text_by_member.items()
            if member[0].endswith(".csv")
        ]
    return members


def read_csv_texts(data_dir: str) -> dict[str, str]:
    """Return the text of each CSV file, keyed by file name."""
    lines_by_file: dict[str, list[str]] = {}
    for row in (
        pq.read_table(f"{data_dir}/ais_csv_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        lines_by_file.setdefault(row["file_name"], []).append(row["line_text"])
    return {name: "\n".join(lines) for name, lines in lines_by_file.items()}


def write_csv_data_set(output_dir: Path, files: dict[str, str]) -> str:
    """Write a data set whose ais_csv_lines table contains the given files, and return its path."""
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, text in files.items()
        for line_no, line in enumerate(text.splitlines(), start=1)
    ]
    return write_data_set(output_dir, [], ais_csv_lines=pa.Table.from_pylist(lines))
