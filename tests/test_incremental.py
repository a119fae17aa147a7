"""Tests for incremental tables with late-arriving data, reruns and interrupted loads."""

from datetime import date
from pathlib import Path

import pytest

from searoom.cli import main
from searoom.config import DayRange
from searoom.incremental import pair_table, ping_tables, vessel_table
from searoom.storage.store import Store
from tests.fleet import (
    ALFA,
    BRAVO,
    CHARLIE,
    DELTA,
    make_encounter,
    make_message,
    messages,
    values,
    write_data_set,
)

DAY = 86400
DEC_13, DEC_14, DEC_15, DEC_16 = (date(2021, 12, day) for day in (13, 14, 15, 16))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def test_ingest_skips_already_loaded_deliveries(spark, store):
    messages_df = messages(
        spark,
        [
            make_message(ALFA),
            make_message(ALFA),
            make_message(ALFA, DAY),
            make_message(None, 2 * DAY),
        ],
    )
    ping_tables.ingest_days(messages_df, store, DayRange.single(DEC_13))
    initial_files = set(store.read(ping_tables.DELIVERY_TABLE).inputFiles())
    for _ in range(2):
        ping_tables.ingest_days(messages_df, store, DayRange(DEC_13, DEC_15))
    deliveries_df = ping_tables.describe_deliveries(store, DayRange(DEC_13, DEC_15))
    expected = [(DEC_13, 1, 2), (DEC_14, 2, 1), (DEC_15, None, 0)]
    assert values(deliveries_df, "file_day", "loaded_by_run", "pings") == expected
    assert initial_files < set(store.read(ping_tables.DELIVERY_TABLE).inputFiles())


def test_redelivery_replaces_all_rows_from_original_delivery(spark, store):
    def read_stored_pings() -> list:
        return values(store.read(ping_tables.REPORT_DAY_TABLE), "ping_day", "mmsi")

    initial_rows = [
        make_message(ALFA),
        make_message(BRAVO, file_day=DEC_14),
        make_message(CHARLIE, DAY),
    ]
    ping_tables.merge_deliveries(messages(spark, initial_rows), store)
    assert read_stored_pings() == [(DEC_13, ALFA), (DEC_13, BRAVO), (DEC_14, CHARLIE)]
    ping_tables.merge_deliveries(messages(spark, [make_message(DELTA, DAY)]), store)
    assert read_stored_pings() == [(DEC_13, ALFA), (DEC_14, DELTA)]
    ping_tables.merge_deliveries(messages(spark, [make_message(None, DAY)]), store)
    assert read_stored_pings() == [(DEC_13, ALFA)]


def test_overlapping_loads_are_idempotent_and_select_most_frequent_name_overall(
    spark, store, tmp_path
):
    names_by_day = {DEC_13: "AAABB", DEC_14: "CCCBB"}
    rows = [
        make_message(ALFA, vessel_name=name, file_day=day)
        for day, names in names_by_day.items()
        for name in names
    ]
    input_path = f"{write_data_set(tmp_path / 'data', rows)}/ais_messages.parquet"
    for days in (["2021-12-13"], ["2021-12-12", "2021-12-14"], []):
        assert (
            main(
                ["load", "vessels", *days, "--input", input_path, "--store", store.path]
            )
            == 0
        )
    assert values(
        store.read(vessel_table.VESSEL_TABLE), "vessel_name", "imo", "pings"
    ) == [("B", None, 10)]


def test_late_pings_remove_and_restore_next_day_pair(spark, store, monkeypatch):
    def load(rows: list[dict]) -> list:
        pair_table.update_pair_summary(messages(spark, rows), store)
        return values(pair_table.read_pair_summary(store), "mmsi_a", "close_minutes")

    def list_unaffected_partition_files() -> set[str]:
        return {
            file
            for file in store.read(pair_table.MINUTE_TABLE).inputFiles()
            if "2021-12-08" in file
        }

    def raise_interrupted(*args):
        raise InterruptedError

    midnight = 22 * 3600
    rows = make_encounter(ALFA, BRAVO, 10, minutes=1, start=midnight) + make_encounter(
        CHARLIE, DELTA, 10, start=-5 * DAY
    )
    assert load(rows) == [(ALFA, 1), (CHARLIE, 3)]
    initial_files = list_unaffected_partition_files()

    outlier_rows = [make_message(ALFA, midnight - 20, east=9000, file_day=DEC_15)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(pair_table, "_update_summary", raise_interrupted)
        load(outlier_rows)
    assert load(rows) == [(ALFA, 1), (CHARLIE, 3)]
    assert load(outlier_rows) == [(CHARLIE, 3)]
    assert load([make_message(ALFA, midnight - 10, file_day=DEC_16)]) == [
        (ALFA, 1),
        (CHARLIE, 3),
    ]
    assert initial_files and list_unaffected_partition_files() == initial_files


def test_load_skips_unaffected_minute_partitions_and_writes_only_changed_pairs(
    spark, store
):
    initial_rows = make_encounter(
        ALFA, BRAVO, 10, start=-5 * DAY, sog=4.0
    ) + make_encounter(CHARLIE, DELTA, 10, start=-4 * DAY)
    pair_table.update_pair_summary(messages(spark, initial_rows), store)
    # Corrupt the existing minute table files so that any attempt to read them fails.
    for file in store.read(pair_table.MINUTE_TABLE).inputFiles():
        Path(file.removeprefix("file://")).write_text("junk")
    pair_table.update_pair_summary(
        messages(spark, make_encounter(ALFA, BRAVO, 10, minutes=1, sog=8.0)), store
    )
    summary_df = pair_table.read_pair_summary(store)
    assert values(summary_df, "mmsi_a", "close_minutes", "mean_sog_a") == [
        (ALFA, 4, 5.0),
        (CHARLIE, 3, 10.0),
    ]
    assert values(store.read(pair_table.SUMMARY_TABLE), "load_no", "mmsi_a") == [
        (0, ALFA),
        (0, CHARLIE),
        (1, ALFA),
    ]


def test_upsert_vessels_rejects_changed_delivery(spark, store):
    vessel_table.upsert_vessels(messages(spark, [make_message(ALFA)]), store)
    with pytest.raises(
        ValueError, match="2021-12-13 was loaded with 1 messages, and now has 2"
    ):
        vessel_table.upsert_vessels(
            messages(spark, [make_message(ALFA), make_message(BRAVO)]), store
        )
