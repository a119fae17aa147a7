"""Arrow and NumPy helpers for code that runs in Python workers."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

from searoom.session import overridden

Batches = Iterator[pa.RecordBatch]


def split_batches(batches: Iterable[pa.RecordBatch], max_text_bytes: int) -> Batches:
    """Yield non-empty batches, each with at most `max_text_bytes` of text excluding its first row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        num_chunks = int(end_offsets[-1]) // max_text_bytes + 1
        split_points = np.searchsorted(
            end_offsets, end_offsets[-1] * np.arange(1, num_chunks) / num_chunks
        )
        for start, end in pairwise(sorted({0, *split_points.tolist(), len(batch)})):
            yield batch.slice(start, end - start)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Cap the Arrow batch size for actions in a `with` block. Both the JVM and Python hold each batch in memory."""
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
