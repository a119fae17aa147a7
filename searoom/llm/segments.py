"""Load tokenizer files and split texts into segments that can be tokenized independently.

Words repeat, so caching segment results on each worker avoids most of the tokenization work.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.llm.documents import text_or_empty

BATCH_BYTES = 20 << 20
# When a worker's cache exceeds this size, it evicts everything except the latest batch's segments.
CACHE_BYTES = 96 << 20

# Maps an array of segments to one list of integers per segment.
SegmentFunction = Callable[[pa.Array], pa.Array]


def read_tokenizer(path: str) -> str:
    """Read the JSON of a `tokenizers` file. Relative paths are resolved against TOKENIZER_DIR, if set."""
    tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    added_tokens = [
        token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
    ]
    if added_tokens and len(Segments.of(pa.array(added_tokens)).places) > len(
        added_tokens
    ):
        raise ValueError(f"An added token of {path} spans words")
    return tokenizer_json


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, converting null text to empty and invalid UTF-8 to replacement characters."""
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


@dataclass(frozen=True)
class Segments:
    """Texts split where ASCII whitespace begins, and before a comma or full stop that follows a-z."""

    distinct: pa.Array
    # Index into `distinct` for each segment of each text, in order.
    places: pa.Array
    # Offsets into `places`: text n has the segments from borders[n] up to borders[n + 1].
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Segments":
        """Split texts into segments without copying their bytes. Texts must not be null."""
        texts = texts.cast(pa.large_string())
        _, offsets, content = texts.buffers()
        starts = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = content[starts[0] : starts[-1]]
        starts = starts - starts[0]
        is_boundary = _find_segment_boundaries(np.frombuffer(content, np.uint8))
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), content
        )
        encoded = segments.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices, np.searchsorted(boundaries, starts)
        )

    def gather(self, segment_values: pa.Array, text_idx: int) -> np.ndarray:
        """Concatenate the values for one text's segments, given one list of values per distinct segment."""
        return segment_values.take(
            self.places[self.borders[text_idx] : self.borders[text_idx + 1]]
        ).values.to_numpy()


class SegmentCache:
    """A memory-bounded cache for the results of a segment function."""

    def __init__(
        self, compute: SegmentFunction, memory_bytes: int = CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._memory_bytes = memory_bytes
        self._segments = pa.array([], pa.large_string())
        self._lists = compute(self._segments)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        batch_idx = pc.index_in(self._segments, value_set=distinct)
        cache_idx = np.full(len(distinct), -1)
        cache_idx[batch_idx.drop_null().to_numpy()] = np.flatnonzero(
            batch_idx.is_valid()
        )
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self._segments) + np.arange(is_miss.sum())
        self._segments = pa.concat_arrays([self._segments, distinct.filter(is_miss)])
        self._lists = pa.concat_arrays(
            [self._lists, self._compute(distinct.filter(is_miss))]
        )
        segment_values = self._lists.take(cache_idx)
        if self._segments.nbytes + self._lists.nbytes > self._memory_bytes:
            self._segments, self._lists = distinct, segment_values
        return segment_values


def make_segment_mapper(
    spark: SparkSession,
    tokenizer_json: str,
    load_segment_fn: Callable[[str], SegmentFunction],
) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Build a worker-side function that maps each text to the concatenated values of its segments.

    Workers reuse their copy of a broadcast across tasks, so the loaded function and its cache are stored there.
    """
    broadcast_state = spark.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def map_texts(texts: pa.Array) -> Iterator[np.ndarray]:
        if "loaded" not in broadcast_state.value:
            broadcast_state.value["loaded"] = SegmentCache(
                load_segment_fn(broadcast_state.value["tokenizer"])
            )
        segments = Segments.of(texts)
        segment_values = broadcast_state.value["loaded"](segments.distinct)
        return (
            segments.gather(segment_values, text_idx) for text_idx in range(len(texts))
        )

    return map_texts


def _find_segment_boundaries(content: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-1] = (content == 0x20) | (content - 0x09 <= 0x0D - 0x09)
    is_boundary[1:] &= content > 0x20
    # In UTF-8, non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    is_boundary[2:] &= content[:-1] != 0xC2
    is_boundary[3:] &= content[:-2] - 0xE1 > 0xE3 - 0xE1
    before_punct = np.flatnonzero((content[1:] == ord(",")) | (content[1:] == ord(".")))
    is_boundary[before_punct + 1] = content[before_punct] - ord("a") <= ord("z") - ord(
        "a"
    )
    return is_boundary
