"""Tests for WARC round trips, chunking and corrupt archives. The pages are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from base64 import b32encode

import pytest

from searoom.llm import queries, warc
from searoom.llm.warc_format import read_records, write_record
from searoom.sources.tables import read_table
from tests.llm.corpus import generate_text, to_sorted_tuples, with_conflicting_columns

LONG_TEXT = "é" + generate_text(1, 30_000)
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def record(page_id, html, refers_to=None):
    payload = html.encode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(payload), digest(payload), record_type, refers_to, True


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, without_broadcasts
):
    rows = [
        (9, "http://a.test/9", "same"),
        (3, "http://a.test/3", "same"),
        (3, "http://a.test/3", "same"),
        (None, "http://a.test/none", "same"),
        (4, None, None),
        (5, "http://a.test/ä b\r\nWARC-Type: metadata", ""),
        (6, "http://a.test/6", LONG_TEXT),
        (7, "http://a.test/7", FAKE_RECORD_HEADER),
    ]
    warc.write_archives(pages(spark, rows), str(tmp_path), chunk_bytes=1000)
    assert to_sorted_tuples(
        warc.page_records(warc.read_chunks(spark, str(tmp_path)))
    ) == to_sorted_tuples(
        [
            record(3, "same"),
            record(9, "same", 3),
            record(None, "same", 3),
            record(4, ""),
            record(5, "", 4),
        ]
        + [record(6, LONG_TEXT), record(7, FAKE_RECORD_HEADER)]
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(b"same") == 1
        and b"\nWARC-Type: metadata" not in archive_bytes
    )


def test_chunks_respect_size_limit_and_include_running_digest(spark, tmp_path):
    warc.write_archives(pages(spark, [(1, "http://a.test/", LONG_TEXT)]), str(tmp_path))
    chunks = (
        warc.read_chunks(spark, str(tmp_path), chunk_bytes=4096)
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == LONG_TEXT.encode()
    assert max(len(chunk.data) for chunk in chunks) == 4096
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert all(
        chunk.payload_digest == digest(LONG_TEXT.encode()[: chunk.payload_bytes])
        for chunk in chunks
    )


def test_writes_record_from_out_of_order_chunks(spark, tmp_path):
    parts = [bytes([n]) * 1000 for n in range(50)]
    metadata = (
        "0" * 32,
        1,
        "http://a.test/",
        hashlib.sha1(b"".join(parts)).hexdigest(),
        50_000,
        None,
    )
    chunks_df = spark.createDataFrame(
        [(*metadata, *chunk) for chunk in reversed(list(enumerate(parts)))],
        "record_id string, page_id long, url string, sha1 string, stored_bytes long, refers_to_record string,"
        "chunk_no long, data binary",
    )
    warc.write_chunks(chunks_df, str(tmp_path))
    result_df = warc.page_records(warc.read_chunks(spark, str(tmp_path)))
    assert to_sorted_tuples(result_df) == [
        (1, 50_000, digest(b"".join(parts)), "response", None, True)
    ]


def test_large_record_is_streamed_with_bounded_memory():
    archive, megabytes = io.BytesIO(), 100
    tracemalloc.start()
    write_record(
        archive,
        {"Content-Length": megabytes << 20},
        (bytes(1 << 20) for _ in range(megabytes)),
    )
    archive.seek(0)
    sizes = [len(chunk.data) for _, chunk in read_records(gzip.open(archive), 1 << 20)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [1 << 20] * megabytes and peak < 10 << 20


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (chunk,) = warc.read_chunks(spark, str(tmp_path)).collect()
    assert (chunk.record_type, chunk.page_id, chunk.data) == ("resource", None, b"hi")


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 20\r\n\r\nshort")
    with pytest.raises(Exception, match="cut.warc is damaged"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_non_empty_output_dir_is_rejected(
    spark, tmp_path
):
    warc.write_archives(pages(spark, []), str(tmp_path))
    assert warc.page_records(warc.read_chunks(spark, str(tmp_path))).isEmpty()
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, []), str(tmp_path))


def test_round_trip_query_returns_every_page(spark, small_data):
    first_id_by_html, expected = {}, []
    for page in read_table(spark, small_data, "pages").orderBy("page_id").collect():
        expected.append(
            record(page.page_id, page.html or "", first_id_by_html.get(page.html or ""))
        )
        first_id_by_html.setdefault(page.html or "", page.page_id)
    assert to_sorted_tuples(
        queries.warc_round_trip(spark, small_data)
    ) == to_sorted_tuples(expected)
