"""Tests for the incremental output and restart recovery of streaming jobs."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from searoom.cli import main
from searoom.storage.store import Store
from searoom.streaming.csv_ingest import read_ingested, start_csv_ingest
from searoom.streaming.detection import EncounterAlerts, JumpFilter, PairMinutes
from searoom.streaming.feed import read_feed_stream
from searoom.streaming.jobs import BATCH_LOAD_PREFIX
from searoom.streaming.monitors import LatestPositions, SilenceAlerts
from tests.fleet import (
    ALFA,
    BRAVO,
    CHARLIE,
    DELTA,
    at,
    csv_text,
    make_encounter,
    make_message,
    message_table,
    messages,
    values,
)

DAY = 86400
BUOY = 219_000_099


def make_heartbeat(seconds: int) -> dict:
    """Build a ping from a distant, slow vessel to advance the feed's event time."""
    return make_message(BUOY, seconds, north=50_000, sog=1.0)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append messages to the feed and process them with a new job instance, simulating a restart."""

    def append_and_run(job_class, rows: list[dict]):
        messages(spark, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        job = job_class(
            read_feed_stream(spark, str(tmp_path / "feed")),
            Store(spark, tmp_path / "store"),
        )
        job.catch_up()
        return job

    return append_and_run


def with_failure_before_commit(job_class):
    """Return a job subclass that fails after storing a batch but before Spark commits it to the checkpoint."""

    class FailingJob(job_class):
        def _take_batch(self, batch_df, batch_id):
            super()._take_batch(batch_df, batch_id)
            if self.store.has_load(BATCH_LOAD_PREFIX, batch_id):
                raise InterruptedError

    return FailingJob


def test_jump_filter_handles_late_pings_and_batch_replay(deliver):
    deliver(
        JumpFilter,
        [
            make_message(ALFA, 0),
            make_message(ALFA, 20),
            make_message(ALFA, 30),
            make_message(ALFA, 30),
        ],
    )
    late_spike = make_message(ALFA, 10, east=9000, file_day=date(2021, 12, 14))
    too_late_spike = make_message(ALFA, 25, east=9000, file_day=date(2021, 12, 15))
    with pytest.raises(Exception, match="InterruptedError"):
        deliver(
            with_failure_before_commit(JumpFilter),
            [late_spike, too_late_spike, make_heartbeat(3 * DAY)],
        )
    job = deliver(JumpFilter, [])
    assert values(job.result(), "ts") == [(at(0),), (at(30),), (at(30),)]
    assert values(job.set_aside(), "ts", "reason") == [(at(25), "untimely")]

    job.finish()
    job.finish()
    assert values(job.result(), "mmsi") == [(ALFA,)] * 3 + [(BUOY,)]
    with pytest.raises(RuntimeError, match="declared ended"):
        job.catch_up()


def test_accepts_any_batch_boundary_and_quarantines_out_of_order_data(deliver, caplog):
    midnight, next_day = -2 * 3600, date(2021, 12, 14)
    deliver(
        PairMinutes,
        [make_message(ALFA, midnight), make_heartbeat(midnight + 2 * DAY - 1)],
    )
    job = deliver(
        PairMinutes,
        [make_message(BRAVO, midnight, file_day=next_day), make_heartbeat(9 * DAY)],
    )
    assert values(job.result(), "mmsi_a", "mmsi_b", "frames") == [(ALFA, BRAVO, 1)]
    assert "out of order" not in caplog.text and job.set_aside().isEmpty()
    deliver(PairMinutes, [make_message(CHARLIE, midnight)])
    assert "out of order" in caplog.text
    assert values(job.set_aside(), "mmsi", "reason") == [(CHARLIE, "out_of_order")]


def test_reads_file_with_old_modification_time(spark, deliver, tmp_path):
    job = deliver(LatestPositions, [make_message(ALFA)])
    pq.write_table(message_table([make_message(BRAVO)]), tmp_path / "feed/old.parquet")
    os.utime(tmp_path / "feed/old.parquet", (at(0).timestamp(),) * 2)
    job.catch_up()
    assert values(job.result(), "mmsi") == [(ALFA,), (BRAVO,)]


def test_episodes_spanning_batches_are_evaluated_when_complete(deliver):
    short_encounter = make_encounter(
        ALFA, BRAVO, 10, minutes=5, start=38 * 60, east=9000
    )
    long_encounter = make_encounter(CHARLIE, DELTA, 10, minutes=45)
    job = deliver(
        EncounterAlerts,
        [*short_encounter, *long_encounter, make_heartbeat(2 * DAY + 40 * 60)],
    )
    assert job.result().count() == 0
    job = deliver(EncounterAlerts, [make_heartbeat(5 * DAY)])
    assert values(job.result(), "mmsi_a", "start_ts", "close_minutes") == [
        (ALFA, at(38 * 60), 5)
    ]


def test_silence_alert_is_emitted_immediately_and_updated_by_resumed_and_late_pings(
    deliver,
):
    rows = [
        make_message(ALFA, 0),
        make_message(ALFA, 600),
        make_message(BRAVO, 0),
        make_message(BRAVO, 60, sog=0.0),
    ]
    job = deliver(SilenceAlerts, [*rows, make_heartbeat(1201)])
    assert values(job.result(), "mmsi", "last_ts", "resumed_ts") == [
        (ALFA, at(600), None)
    ]
    job = deliver(SilenceAlerts, [make_heartbeat(1300)])
    assert job.store.read(job.provisional_table).count() == 1
    job = deliver(SilenceAlerts, [make_message(ALFA, 2000, lat=None)])
    assert values(job.result(), "mmsi", "last_ts", "resumed_ts") == [
        (ALFA, at(600), at(2000))
    ]
    job = deliver(SilenceAlerts, [make_message(ALFA, 1000), make_heartbeat(3 * DAY)])
    assert values(job.result(), "mmsi", "last_ts", "resumed_ts") == [
        (ALFA, at(1000), at(2000))
    ]


def test_latest_position_ignores_older_pings_and_is_idempotent_on_replay(
    spark, deliver, tmp_path
):
    with pytest.raises(Exception, match="InterruptedError"):
        deliver(
            with_failure_before_commit(LatestPositions),
            [make_message(ALFA, 100), make_message(ALFA, 200, lat=91.0)],
        )
    job = deliver(LatestPositions, [make_message(ALFA, -9 * DAY)])
    assert values(job.result(), "ts", "pings") == [(at(100), 2)]

    messages(spark, [make_message(ALFA, 300)]).write.mode("append").parquet(
        str(tmp_path / "feed")
    )
    main(
        [
            "watch",
            "latest-positions",
            "--feed",
            str(tmp_path / "feed"),
            "--store",
            str(tmp_path / "store"),
        ]
    )
    assert values(job.result(), "ts", "pings") == [(at(300), 3)]


def test_each_csv_file_is_ingested_once(spark, tmp_path):
    input_dir = tmp_path / "watched"
    output_dir = str(tmp_path / "table")
    input_dir.mkdir()
    files = {
        "b.csv": [make_message(ALFA)] * 2,
        "notes.txt": [make_message(DELTA)],
        "a.csv": [make_message(BRAVO)],
    }
    for name, rows in files.items():
        (input_dir / name).write_text(csv_text(rows))
        start_csv_ingest(
            spark, str(input_dir), output_dir, availableNow=True
        ).awaitTermination()
    ingested = values(read_ingested(spark, output_dir), "file_name", "mmsi")
    assert ingested == [("a.csv", BRAVO), ("b.csv", ALFA), ("b.csv", ALFA)]
