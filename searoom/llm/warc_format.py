"""Streaming reader and writer for WARC 1.1 records (ISO 28500), using size-limited chunks."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

Fields = dict[str, str | int | None]

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MEMBER = zlib.MAX_WBITS | 16
_GZIP_LEVEL = 3

# Maximum header size to read, so malformed input cannot exhaust memory.
_HEADER_BYTES = 1 << 24


class Chunk(NamedTuple):
    """A slice of a payload, with the cumulative payload size and digest up to and including it."""

    chunk_no: int
    is_last: bool
    data: bytes
    payload_bytes: int
    payload_digest: str


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32 for use in WARC headers."""
    return b32encode(digest).decode()


def write_record(archive: BinaryIO, fields: Fields, block: Iterable[bytes]) -> None:
    """Append a record as a separate gzip member, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_MEMBER)
    archive.write(compressor.compress(f"WARC/1.1\r\n{header}\r\n".encode()))
    for chunk in block:
        archive.write(compressor.compress(chunk))
    archive.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def read_records(
    archive: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield (header fields, chunk) for each chunk of each record, with field names lowercased.

    The payload is the undecoded body for HTTP messages and the whole content block for other records.
    An empty payload yields one empty chunk. Raises ValueError on a malformed or truncated record.
    """
    while version := archive.readline(_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        fields = _parse_fields(_read_header(archive, _HEADER_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record states no length")
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            size -= len(_read_header(archive, min(size, _HEADER_BYTES)))
        for chunk in _read_payload(archive, size, chunk_bytes):
            yield fields, chunk
        if archive.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError("a record does not end where its length says")


def _read_header(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, stopping at `max_bytes`."""
    header = bytearray()
    while line := archive.readline(max_bytes - len(header)):
        header += line
        if not line.strip(b"\r\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def _read_payload(archive: BinaryIO, size: int, chunk_bytes: int) -> Iterator[Chunk]:
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = archive.read(end - start)
        if len(data) < end - start:
            raise ValueError("a record is cut off")
        digest.update(data)
        yield Chunk(chunk_no, end == size, data, end, encode_base32(digest.digest()))
