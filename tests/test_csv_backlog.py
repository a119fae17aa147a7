"""Tests for streaming ingestion of a backlog of synthetic CSV files."""

import pyarrow as pa

from searoom.streaming.queries import stream_csv_ingest
from tests.effort import collect_job_metrics
from tests.fleet import ALFA, HEADER, csv_line, make_message, values, write_data_set


def test_small_file_backlog_uses_far_fewer_tasks_than_files(spark, tmp_path):
    file_mmsi_pairs = [(f"{index:03}.csv", ALFA + index) for index in range(400)]
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, mmsi in file_mmsi_pairs
        for line_no, text in enumerate([HEADER, csv_line(make_message(mmsi))], 1)
    ]
    data_dir = write_data_set(tmp_path, [], ais_csv_lines=pa.Table.from_pylist(lines))
    actual = []
    metrics = collect_job_metrics(
        spark,
        lambda: actual.extend(
            values(stream_csv_ingest(spark, data_dir), "file_name", "mmsi")
        ),
    )
    assert actual == file_mmsi_pairs
    assert metrics.tasks < len(file_mmsi_pairs) / 4
