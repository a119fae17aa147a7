"""Tests for the end-to-end jobs, their output files and the CLI."""

import json
from datetime import date
from pathlib import Path
from zipfile import BadZipFile

import pytest
from searoom.cli import main
from searoom.config import DayRange
from searoom.exports import maps, reports
from searoom.incremental.ping_tables import read_report_days
from searoom.plans import jobs, queries
from searoom.plans.detection import Detection
from searoom.storage.store import Store
from tests.comparing import assert_same_rows, run_reference_sql
from tests.fleet import (
    ALFA,
    BRAVO,
    CHARLIE,
    DELTA,
    csv_text,
    make_encounter,
    make_message,
    messages,
    records,
    values,
    write_data_set,
    zip_bytes,
)
from tests.unpacking import read_archive_members, write_csv_data_set, read_csv_texts


def published(spark, output_dir: Path) -> dict[str, str]:
    """Return the text of each file found by a recursive Spark read of the output directory, keyed by relative path."""
    file_uris = spark.read.text(str(output_dir), recursiveFileLookup=True).inputFiles()
    files = sorted(Path(uri.removeprefix("file://")) for uri in file_uris)
    return {str(file.relative_to(output_dir)): file.read_text() for file in files}


def detect(input_dir: Path, *options: str) -> int:
    return main(
        [
            "detect",
            "--input",
            str(input_dir),
            "--output",
            str(input_dir / "_out/findings"),
            *options,
        ]
    )


def test_detection_publishes_report_tracks_and_map_and_overwrites_on_rerun(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_text(csv_text(make_encounter(ALFA, BRAVO, metres=40)))
    assert detect(tmp_path) == 0
    assert f"trajectory_{ALFA}.csv" in published(spark, tmp_path / "_out/findings")

    closer_encounter = make_encounter(
        CHARLIE, DELTA, metres=20, minutes=2, start=7200, vessel_name=None
    )
    closer_encounter[1] |= {"lat": 55.2001}
    (tmp_path / "ais-2021-12-13.zip").write_bytes(
        zip_bytes({"two.csv": csv_text(closer_encounter)})
    )
    assert detect(tmp_path, "--format", "zip") == 0
    files = published(spark, tmp_path / "_out/findings")
    expected_report = (
        f"Vessel A: UNKNOWN (MMSI {CHARLIE})\n"
        f"Vessel B: UNKNOWN (MMSI {DELTA})\n"
        "Collision time (UTC): 2021-12-13 04:00:00.500000\n"
        "Position A: (55.200000, 14.200000)\n"
        "Position B: (55.200100, 14.200000)\n"
        "Minimum distance: 11.1 m\n"
        "Close-approach duration: 2 minutes\n"
    )
    summary = (tmp_path / "_out/findings" / jobs.SUMMARY_FILE).read_text()
    assert summary.startswith("Missing days: 2021-12-01, ")
    expected_counts = "Screened pings: 10\nClose frames: 5\nQualifying pairs: 2\n"
    assert summary.endswith(expected_counts + files["result.txt"]) and len(files) == 4
    assert (
        files["result.txt"]
        == f"{expected_report}Map: {tmp_path}/_out/findings/collision_map.geojson\n"
    )
    track = files[f"trajectory_{DELTA}.csv"]
    assert track.startswith("ts,lat,lon,sog\n2021-12-13 04:00:01,55.2001,14.2,10.0\n")
    assert len(json.loads(files["collision_map.geojson"])["features"]) == 7
    assert not any(str(ALFA) in name + text for name, text in files.items())


def test_detection_reports_no_encounter_when_no_pair_qualifies(spark, tmp_path):
    (tmp_path / "one.csv").write_text(csv_text(make_encounter(ALFA, BRAVO, metres=40)))
    assert detect(tmp_path) == 0
    assert detect(tmp_path, "--min-close-minutes", "4") == 1
    expected_summary = f"Screened pings: 6\nClose frames: 3\nQualifying pairs: 0\n{jobs.NO_ENCOUNTER_MESSAGE}\n"
    assert (
        tmp_path / "_out/findings" / jobs.SUMMARY_FILE
    ).read_text() == expected_summary
    assert published(spark, tmp_path / "_out/findings") == {
        "result.txt": f"{jobs.NO_ENCOUNTER_MESSAGE}\n"
    }


def test_detects_encounter_across_archive_members_and_reports_corrupt_archive_name(
    spark, tmp_path
):
    rows = make_encounter(ALFA, BRAVO, metres=40)
    archive = tmp_path / "december.zip"
    cli_args = ["detect", "--input", str(archive), "--output", str(tmp_path / "out")]
    archive.write_bytes(
        zip_bytes(
            {
                "a.csv": csv_text(rows[::2]),
                "b.csv": csv_text(rows[1::2]),
                "readme.txt": "",
            }
        )
    )
    assert main(cli_args) == 0
    archive.write_bytes(archive.read_bytes()[:-30])
    with pytest.raises(BadZipFile, match="december.zip"):
        main(cli_args)
    assert (
        "Minimum distance: 40.0 m" in published(spark, tmp_path / "out")["result.txt"]
    )


def test_detection_from_store_prunes_partitions_and_includes_late_pings(
    spark, tmp_path, capsys
):
    rows = make_encounter(
        ALFA, BRAVO, 40, file_day=date(2021, 12, 20)
    ) + make_encounter(CHARLIE, DELTA, 20, start=86400)
    rows += make_encounter(ALFA, BRAVO, 10, minutes=2, start=9 * 86400)
    result_df = queries.detect_periods_from_store(
        spark, write_data_set(tmp_path, rows), str(tmp_path)
    )
    assert values(result_df, "study_no", "pair_rank", "mmsi_a", "close_minutes") == [
        (1, 1, ALFA, 3),
        (2, 1, CHARLIE, 3),
        (2, 2, ALFA, 3),
        (3, 1, ALFA, 5),
        (3, 2, CHARLIE, 3),
    ]
    assert f"trajectory_{DELTA}.csv" in published(spark, tmp_path / "study-2")
    single_day_df = read_report_days(
        Store(spark, tmp_path / "pings"), DayRange.single(date(2021, 12, 13))
    )
    single_day_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(ping_day" in capsys.readouterr().out
    assert all("ping_day=2021-12-13" in file for file in single_day_df.inputFiles())
    assert (
        detect(
            tmp_path / "pings",
            "--format",
            "store",
            "--period",
            "2021-12-01",
            "2021-12-02",
        )
        == 1
    )


def test_each_half_month_run_leaves_only_its_four_output_files(spark, tmp_path):
    rows = make_encounter(ALFA, BRAVO, 40) + make_encounter(
        CHARLIE, DELTA, 20, minutes=5, start=9 * 86400
    )
    result_df = queries.publish_detection_result(spark, write_data_set(tmp_path, rows))
    expected = []
    for run_no, pair, ping_count in [(1, (ALFA, BRAVO), 3), (2, (CHARLIE, DELTA), 5)]:
        expected += [
            (run_no, jobs.MAP_FILE, 7, None),
            (run_no, jobs.RESULT_FILE, None, jobs.MAP_FILE),
        ]
        expected += [
            (run_no, f"trajectory_{mmsi}.csv", ping_count, None) for mmsi in pair
        ]
    assert values(result_df, "run_no", "file_name", "records", "map_file") == expected
    (first_report,), _ = values(
        result_df.filter("report_text IS NOT NULL"), "report_text"
    )
    assert first_report.startswith(
        f"Vessel A: VESSEL {ALFA}"
    ) and first_report.endswith("duration: 3 minutes")


def reference_encounters(files: dict[str, str], folder: Path):
    """Return the ranked encounters that the reference SQL computes from raw CSV files."""
    rows = run_reference_sql(
        "ais_csv_scan", write_csv_data_set(folder / "lines", files)
    ).to_pylist()
    data_dir = write_data_set(
        folder / "messages", [row | {"file_day": date.min} for row in rows]
    )
    return run_reference_sql("ranked_encounters", data_dir).sort_by("pair_rank")


def test_detection_from_csv_files(spark, small_data, tmp_path):
    result_df = queries.collision_detection_from_csv(spark, small_data)
    assert_same_rows(
        result_df,
        reference_encounters(read_csv_texts(small_data), tmp_path).select(
            result_df.columns
        )[:1],
    )


def test_detection_from_monthly_archive(spark, small_data, tmp_path):
    result_df = queries.detect_from_monthly_archive(spark, small_data)
    assert_same_rows(
        result_df,
        reference_encounters(read_csv_texts(small_data), tmp_path).select(
            result_df.columns
        ),
    )


def test_detection_from_partially_extracted_folder(spark, small_data, tmp_path):
    files = read_csv_texts(small_data)
    extracted_prefixes = {name[:14] for name in files}
    for archive, member, text in read_archive_members(small_data):
        if (
            archive.startswith("ais-2021-12-")
            and archive[:14] not in extracted_prefixes
        ):
            files[f"{archive}/{member}"] = text
    result_df = queries.acquire_and_detect(spark, small_data)
    assert_same_rows(
        result_df, reference_encounters(files, tmp_path).select(result_df.columns)
    )


def test_exports_handle_single_point_tracks_null_names_and_half_up_rounding(spark):
    rows = make_encounter(ALFA, BRAVO, 10, minutes=1) + make_encounter(
        ALFA, BRAVO, 90, minutes=1, start=7200
    )
    detection = Detection.of_messages(
        messages(spark, [row | {"vessel_name": None} for row in rows])
    )
    encounters_df = detection.with_names(detection.encounters).drop("dist_m")
    features_df = maps.build_map_features(
        encounters_df.selectExpr("*", "2.5d AS dist_m"),
        detection.tracks_around(encounters_df),
    )
    features_by_name = {row["feature"]: row for row in records(features_df)}
    assert features_by_name["track_a"]["label"] == f"{ALFA} (MMSI {ALFA})"
    assert (
        json.loads(features_by_name["track_a"]["geojson"])["geometry"]["coordinates"]
        == [[14.2, 55.2]] * 2
    )
    assert features_by_name["incident"]["label"].endswith("(3 m)")
    report = (
        reports.with_report_text(encounters_df.selectExpr("*", "0.25d AS dist_m"))
        .first()
        .report_text
    )
    assert "Minimum distance: 0.3 m" in report


def test_cli_unpacks_single_day(spark, tmp_path, capsys):
    (tmp_path / "ais-2021-12-13.zip").write_bytes(
        zip_bytes({"ais-2021-12-13.csv": csv_text([])})
    )
    (tmp_path / "ais-2021-12-13-b.zip").write_bytes(b"")
    assert main(["unpack", str(tmp_path), "2021-12-13"]) == 0
    stdout = capsys.readouterr().out
    assert "2021-12-13|extracted" in stdout and "ais-2021-12-13-b.zip" in stdout


def test_dossiers_rank_collision_above_closer_routine_encounter(spark, tmp_path):
    hull = {"heading": 0, "size_a": 60.0, "size_b": 20.0, "size_c": 6.0, "size_d": 6.0}
    collision_rows = make_encounter(ALFA, BRAVO, 300, minutes=3, start=-180, **hull)
    collision_rows += make_encounter(ALFA, BRAVO, 50, minutes=1, **hull)
    drifting_rows = [
        make_message(BRAVO, 60 * minute, north=60, sog=1.0) for minute in range(1, 9)
    ]
    rescue_row = make_message(DELTA + 1, 3000, ship_type="Search and Rescue vessel")
    routine_rows = make_encounter(CHARLIE, DELTA, 1, minutes=9, start=86400)
    data_dir = write_data_set(
        tmp_path, [*collision_rows, *drifting_rows, rescue_row, *routine_rows]
    )
    dossiers_df = queries.incident_dossiers(spark, data_dir)
    assert values(dossiers_df, "pair_rank", "mmsi_a", "signs") == [
        (1, ALFA, 4),
        (2, CHARLIE, 0),
    ]
