"""Tests for CSV, archive and data folder ingestion. Malformed lines and corrupt archives are synthetic."""

import zipfile
from datetime import date

import pytest

from searoom.config import DayRange
from searoom.session import overridden
from searoom.sources import archives, data_folder, quarantine, queries
from searoom.sources.csv_files import read_csv, read_csv_stream
from searoom.sources.data_folder import unpack_missing_days
from searoom.storage.folders import Folder
from searoom.storage.named_files import read_lines
from searoom.storage.store import Store
from tests.comparing import assert_same_rows, run_reference_sql
from tests.fleet import (
    ALFA,
    BRAVO,
    HEADER,
    csv_line,
    csv_text,
    make_message,
    records,
    values,
    zip_bytes,
)
from tests.unpacking import read_archive_members, write_csv_data_set, unzip

DAYS = DayRange(date(2021, 12, 1), date(2021, 12, 4))
SINGLE_PING_CSV = csv_text([make_message(ALFA)])


def corrupt_archive(archive: bytes, marker: bytes) -> bytes:
    """Corrupt an archive member by swapping the case of the last occurrence of `marker`."""
    head, _, tail = archive.rpartition(marker)
    return head + marker.swapcase() + tail


def test_csv_fields_map_by_position_and_preserve_raw_text(spark, tmp_path):
    lines = [
        csv_line(make_message(BRAVO)),
        csv_line(
            make_message(
                ALFA,
                vessel_name=" Ærø, II ",
                destination="C:\\",
                width_m="wide",
                heading=12.5,
            )
        ),
        f"junk,,{ALFA + 1}",
        f"junk,,{ALFA + 2}" + "," * 30_000,
        *(
            csv_line(make_message(ALFA) | bad_field)
            for bad_field in ({"mmsi": 2**31}, {"lon": "14,2"}, {"sog": "9d"})
        ),
    ]
    file = tmp_path / "delivery.txt"
    file.write_text("\r\n".join(lines))
    full_row, short_row, long_row = records(read_csv(spark, str(file)), "mmsi")
    assert (full_row["vessel_name"], full_row["destination"]) == (" Ærø, II ", "C:\\")
    assert (full_row["file_name"], full_row["width_m"], full_row["heading"]) == (
        "delivery.txt",
        None,
        None,
    )
    assert (short_row["ts_text"], short_row["mobile_type"], short_row["lat"]) == (
        "junk",
        None,
        None,
    )
    assert long_row["mmsi"] == ALFA + 2
    assert read_csv(spark, str(file)).select("imo").count() == 3


@pytest.mark.parametrize("block_bytes", ["128m", "300k"])
def test_batch_stream_and_archive_readers_return_same_records(
    spark, tmp_path, block_bytes
):
    wide_line = (
        csv_line(make_message(BRAVO, vessel_name='"A", B')).replace('"A"', '""A""')
        + "," * 1_100_000
    )
    contents = {
        "blank first line.csv": f"\n{csv_line(make_message(ALFA))}\r\n\t\n  \r\n",
        "no header.csv": "\n".join(
            [
                csv_line(make_message(ALFA)),
                wide_line,
                csv_line(make_message(ALFA, vessel_name="A\rB")),
            ]
        ),
    }
    folder = tmp_path / "files"
    folder.mkdir()
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    (tmp_path / "all.zip").write_bytes(zip_bytes(contents))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        writer = read_csv_stream(spark, str(folder)).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            str(tmp_path / "table"), checkpointLocation=str(tmp_path / "state")
        ).awaitTermination()
        zip_df = archives.read_archive(
            spark, str(tmp_path / "all.zip")
        ).withColumnRenamed("member_name", "file_name")
        for result_df in (
            read_csv(spark, str(folder)),
            spark.read.parquet(str(tmp_path / "table")),
            zip_df,
        ):
            assert values(
                result_df, "file_name", "mmsi", "vessel_name", "ship_type"
            ) == [
                ("blank first line.csv", ALFA, f"VESSEL {ALFA}", "Cargo"),
                ("blank first line.csv", None, None, None),
                ("no header.csv", ALFA, "A\rB", "Cargo"),
                ("no header.csv", BRAVO, '"A", B', "Cargo"),
            ]


def test_each_csv_line_is_stored_or_quarantined_exactly_once(spark, tmp_path):
    rows = [
        make_message(ALFA),
        make_message(None),
        make_message(ALFA, ts_text="junk"),
        make_message(None, lat="N/A"),
    ]
    (tmp_path / "day.csv").write_text(csv_text(rows) + f"\n{HEADER}\n")
    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        quarantine.validate_lines(
            read_lines(spark, str(tmp_path / "day.csv")), store, "day"
        )
    assert values(store.read(quarantine.PING_TABLE), "line_no", "mmsi") == [(2, ALFA)]
    assert values(store.read(quarantine.QUARANTINE_TABLE), "line_no", "reason") == [
        (3, "missing_mmsi"),
        (4, "bad_timestamp"),
        (5, "malformed_lat"),
        (7, "malformed_mmsi"),
    ]


def test_corrupt_archives_record_a_reason_and_load_no_rows(spark, tmp_path):
    members = {
        "a.csv": SINGLE_PING_CSV,
        "in/b.csv": SINGLE_PING_CSV.replace("\n", "\r\n"),
        "c.csv": SINGLE_PING_CSV.strip(),
    }
    valid_zip = zip_bytes(
        {
            **members,
            "d.csv": HEADER,
            "e.csv": "",
            "f.CSV": SINGLE_PING_CSV,
            "readme.txt": SINGLE_PING_CSV,
        }
    )
    corrupt_zips = {
        "checksum.zip": corrupt_archive(
            zip_bytes(members, zipfile.ZIP_STORED), b"Cargo"
        ),
        "compression.zip": corrupt_archive(
            zip_bytes(members, zipfile.ZIP_BZIP2), b"BZh"
        ),
        "cut.zip": valid_zip[: len(valid_zip) // 2],
        "empty.zip": b"",
        "headless.zip": valid_zip[40:],
        "text.zip": SINGLE_PING_CSV.encode(),
    }
    for name, content in {"sound.zip": valid_zip, **corrupt_zips}.items():
        (tmp_path / name).write_bytes(content)
    store = Store(spark, tmp_path / "store")
    archives.ingest_archives(spark, str(tmp_path), store)
    stored = values(
        store.read(archives.RECORD_TABLE),
        "archive_name",
        "member_name",
        "mmsi",
        "size_d",
    )
    assert stored == [("sound.zip", name, ALFA, None) for name in sorted(members)]
    reasons = dict(
        values(store.read(archives.UNREADABLE_TABLE), "archive_name", "reason")
    )
    assert list(reasons) == list(corrupt_zips) and all(reasons.values())


def test_corruption_detection_matches_in_memory_unzip(spark, tmp_path):
    valid_zip = zip_bytes({"a.csv": SINGLE_PING_CSV, "readme.txt": "notes"})
    variants = [
        zip_bytes({}),
        *(valid_zip[:length] for length in range(0, len(valid_zip), 9)),
    ]
    variants += [
        valid_zip[:i] + bytes([byte ^ 0xFF]) + valid_zip[i + 1 :]
        for i, byte in enumerate(valid_zip)
    ]
    for index, content in enumerate(variants):
        (tmp_path / f"{index:04d}.zip").write_bytes(content)
    expected_unreadable = [
        (f"{index:04d}.zip",)
        for index, content in enumerate(variants)
        if unzip(content) is None
    ]
    assert 0 < len(expected_unreadable) < len(variants)
    assert (
        values(
            archives.inspect_archives(Folder(spark, tmp_path)).unreadable,
            "archive_name",
        )
        == expected_unreadable
    )


def test_large_archive_member_is_split_on_line_boundaries(spark, tmp_path):
    rows = [make_message(ALFA, second, destination="Ø" * 500) for second in range(9000)]
    assert len(csv_text(rows).encode()) > 2 * archives.BLOCK_BYTES
    (tmp_path / "large.zip").write_bytes(
        zip_bytes({"large.csv": csv_text(rows)}, zipfile.ZIP_STORED)
    )
    result_df = archives.read_members(
        archives.inspect_archives(Folder(spark, tmp_path)), large_member_bytes=1
    )
    assert values(result_df, "ts_text", "destination") == [
        (row["ts_text"], "Ø" * 500) for row in rows
    ]


def test_archive_ingest_matches_scan_of_extracted_files(spark, small_data, tmp_path):
    members = {
        f"{archive}/{name}": text
        for archive, name, text in read_archive_members(small_data)
    }
    result_df = queries.ais_zip_ingest(spark, small_data)
    result_df = result_df.selectExpr(
        "concat(archive_name, '/', member_name) AS file_name", *result_df.columns[2:]
    )
    assert_same_rows(
        result_df,
        run_reference_sql("ais_csv_scan", write_csv_data_set(tmp_path, members)),
    )


@pytest.fixture
def folder(tmp_path):
    contents = {
        "ais-2021-12-01.csv": SINGLE_PING_CSV.encode(),
        "ais-2021-12-01-more.zip": b"never opened",
        "ais-2021-12-02-a.zip": zip_bytes(
            {"day.csv": SINGLE_PING_CSV, "../day.csv": SINGLE_PING_CSV + "\nlast"}
        ),
        "ais-2021-12-02-b.zip": zip_bytes({"day.csv": "", "readme.txt": "notes"}),
        "ais-2021-12-02-c.zip": b"",
        "ais-2021-12-03.zip": b"broken",
        "ais-2021-12-09.zip": zip_bytes({"ais-2021-12-09.csv": SINGLE_PING_CSV}),
        "undated.csv": SINGLE_PING_CSV.encode(),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


def csv_files(folder) -> dict:
    return {
        file.name: (file.stat().st_mtime_ns, file.read_bytes())
        for file in folder.glob("*.csv")
    }


def test_extracts_only_days_without_csv_files(spark, folder):
    result = unpack_missing_days(spark, str(folder), DAYS)
    assert [
        tuple(row.values())[1:] for row in records(result.by_day(), "file_day")
    ] == [
        ("skipped", 1, 2, 0),
        ("extracted", 3, 6, 1),
        ("missing", 0, 0, 1),
        ("missing", 0, 0, 0),
    ]
    assert result.remarks()[0] == "Missing days: 2021-12-03, 2021-12-04"

    files_before = csv_files(folder)
    rerun_result = unpack_missing_days(spark, str(folder), DAYS)
    assert list(rerun_result.outcomes.values()) == [
        "skipped",
        "skipped",
        "missing",
        "missing",
    ]
    assert csv_files(folder) == files_before


def test_extracts_single_day(spark, folder):
    files_before = set(csv_files(folder))
    unpack_missing_days(spark, str(folder), DayRange.single(date(2021, 12, 9)))
    assert set(csv_files(folder)) - files_before == {"ais-2021-12-09.csv"}


def test_restart_completes_partially_extracted_day(spark, folder, monkeypatch):
    original_extract = data_folder._extract

    def extract_one_then_fail(inspection):
        original_extract(
            archives.Inspection(
                inspection.folder, inspection.members.limit(1), inspection.unreadable
            )
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(data_folder, "_extract", extract_one_then_fail)
        unpack_missing_days(spark, str(folder), DAYS)
    files_after_failure = csv_files(folder)
    assert (
        unpack_missing_days(spark, str(folder), DAYS).outcomes[date(2021, 12, 2)]
        == "extracted"
    )
    assert (len(files_after_failure), len(csv_files(folder))) == (3, 5)
    assert files_after_failure.items() <= csv_files(folder).items()


def test_acquire_daily_files_reports_every_day_of_study_month(spark, small_data):
    days = records(queries.acquire_daily_files(spark, small_data), "file_day")
    assert len(days) == 31 and {day["outcome"] for day in days} == {
        "skipped",
        "extracted",
        "missing",
    }
    members = read_archive_members(small_data)
    for day in (day for day in days if day["outcome"] != "skipped"):
        texts = [
            text for archive, _, text in members if str(day["file_day"]) in archive
        ]
        assert (day["csv_files"], day["csv_lines"]) == (
            len(texts),
            sum(len(t.splitlines()) for t in texts),
        )
