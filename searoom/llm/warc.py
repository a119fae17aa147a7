"""Read and write WARC archives as DataFrames of payload chunks.

A payload is represented as rows of record_id, chunk_no and at most `chunk_bytes` of data. The writer
streams a record's rows into its gzip member, and the reader streams them out with a running digest.
Neither buffers a whole record, so an archive may contain payloads larger than memory.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searoom.llm.batches import Batches
from searoom.llm.documents import text_or_empty
from searoom.llm.skew import lookup
from searoom.llm.warc_format import Fields, encode_base32, read_records, write_record
from searoom.storage.folders import Folder
from searoom.storage.named_files import TaskFolder, for_each_task, source_file_name
from searoom.storage.scratch import materialize

CHUNK_BYTES = 64 << 10

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 << 20
_ROWS_PER_BATCH = 5000


def write_archives(
    pages: DataFrame,
    output_path: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one record per page (page_id, url, html) to .warc.gz files in a new or empty folder.

    Identical payloads are deduplicated: the page with the smallest id (nulls last) becomes a response
    record and the others become revisit records. Null html is stored as an empty payload and a null url
    as about:blank. Rows with the same id and html become one record with the smallest url. Other columns
    are ignored, and empty input writes no files. WARC-Date is `captured_at`, which defaults to now.
    """
    write_chunks(_build_page_chunks(pages, chunk_bytes), output_path, captured_at)


def write_chunks(
    chunks: DataFrame, output_path: str, captured_at: datetime | None = None
) -> None:
    """Write records of any size from chunk rows, which may be unordered or duplicated.

    In addition to chunk_no and data, each row carries its record's metadata: record_id (32 hex digits),
    page_id, url, sha1 (hex payload digest), stored_bytes (total across chunks) and, for a revisit,
    refers_to_record (the original's record_id). Each task writes one file, which gets its final name
    only once it is complete.
    """
    folder = Folder(chunks.sparkSession, output_path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    target = TaskFolder.of(folder.create())
    warc_date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> None:
        rows = (row for batch in batches for row in batch.to_pylist())
        for part, part_rows in groupby(rows, itemgetter("part")):
            with target.create(f"part-{part:05d}.warc.gz") as file, io.BufferedWriter(
                file, _BUFFER_BYTES
            ) as archive:
                for _, record_rows in groupby(part_rows, itemgetter("record_id")):
                    unique_chunks = (
                        next(group)
                        for _, group in groupby(record_rows, itemgetter("chunk_no"))
                    )
                    first_chunk = next(unique_chunks)
                    block = chain(
                        [_HTTP_HEAD, first_chunk["data"]],
                        map(itemgetter("data"), unique_chunks),
                    )
                    write_record(
                        archive, _build_header_fields(first_chunk, warc_date), block
                    )

    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no", "url"
    )
    for_each_task(
        sorted_chunks.withColumn("part", F.spark_partition_id()), write_partition
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all records in a folder's .warc and .warc.gz files as chunk rows with `CHUNK_SCHEMA`.

    payload_bytes and payload_digest (base32 SHA-1) are cumulative, so the is_last row describes the full
    payload. An empty payload yields one empty chunk, missing header fields are null, and a folder without
    archives yields no rows. A corrupt archive fails the job with an error that names the file.
    """
    source = TaskFolder.of(Folder(spark, path))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for row in _read_chunk_rows(source, file_name, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"])
                if buffered_bytes >= _BUFFER_BYTES or len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select(source_file_name().alias("archive")).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def page_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per response or revisit record.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and intact. A revisit
    inherits the computed size and digest of its original response, and refers_to is that response's
    page_id; all three are null if the response is missing. intact indicates whether the computed digest
    matches the one in the header.
    """
    is_page = F.col("record_type").isin("response", "revisit")
    records = materialize(
        chunks.where(F.col("is_last") & is_page).drop("data", "url", "archive"),
        "records",
    )
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    originals = (
        responses.select(
            F.col("record_id").alias("refers_to_record"),
            F.col("page_id").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        )
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .distinct()
    )
    revisits = lookup(revisits, originals, ["refers_to_record"], "record_id")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        (F.col("stated_digest") == F.concat(F.lit("sha1:"), "payload_digest")).alias(
            "intact"
        ),
    )


def _build_page_chunks(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split pages into chunk rows. Deduplication compares digests, so each payload is shuffled only once."""
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    ).withColumn("record_id", _record_id("page_id"))
    stored_bytes = F.when(
        F.col("refers_to_record").isNull(), F.length("payload")
    ).otherwise(0)
    last_chunk_no = F.greatest(
        F.ceil(F.col("stored_bytes") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    chunk_length = F.least("stored_bytes", F.lit(chunk_bytes))
    return (
        records.join(_find_revisit_targets(records), "record_id", "left")
        .withColumn("stored_bytes", stored_bytes)
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no)))
        .withColumn(
            "data",
            F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_length),
        )
        .drop("payload")
    )


def _find_revisit_targets(records: DataFrame) -> DataFrame:
    """Map each revisit to its original record, matching on SHA-256 because SHA-1 has known collisions."""
    digests = records.select(
        "record_id", "page_id", "sha1", F.unhex(F.sha2("payload", 256)).alias("sha256")
    )
    digests = materialize(digests, "digests")
    duplicate_digests = (
        digests.groupBy("sha256")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    return (
        lookup(digests, duplicate_digests, ["sha256"], "record_id", "inner")
        .select("record_id", _record_id("first_page").alias("refers_to_record"))
        .where(F.col("record_id") != F.col("refers_to_record"))
        .distinct()
    )


def _record_id(page_id_col: str) -> Column:
    """Derive UUID hex digits from the page id and payload digest, so ids are stable across task retries."""
    return F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "sha1"))


def _build_header_fields(row: dict, warc_date: str) -> Fields:
    def format_urn(digits: str) -> str:
        return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-3{digits[13:16]}-8{digits[17:20]}-{digits[20:]}>"

    original_id = row["refers_to_record"]
    return {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": format_urn(row["record_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(bytes.fromhex(row['sha1']))}",
        "WARC-Refers-To": original_id and format_urn(original_id),
        "WARC-Profile": original_id
        and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP_HEAD) + row["stored_bytes"],
    }


def _read_chunk_rows(
    source: TaskFolder, file_name: str, chunk_bytes: int
) -> Iterator[dict]:
    with io.BufferedReader(source.open(file_name), _BUFFER_BYTES) as file:
        try:
            for fields, chunk in read_records(
                gzip.open(file) if file_name.endswith(".gz") else file, chunk_bytes
            ):
                page_id = fields.get("warc-page-id", "")
                yield chunk._asdict() | {
                    "archive": file_name,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "page_id": (
                        int(page_id) if page_id.removeprefix("-").isdecimal() else None
                    ),
                    "refers_to_record": fields.get("warc-refers-to"),
                    "stated_digest": fields.get("warc-payload-digest"),
                }
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise ValueError(f"{file_name} is damaged: {exc}") from exc
