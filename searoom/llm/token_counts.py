"""Exact token counts for every prefix of a text, used to measure and truncate texts against token budgets.

Truncating an encoding to n tokens is not the same as encoding the truncated text, and a longer prefix can
even have fewer tokens. The counts from `prefix_bpe` are exact at every character. No shuffle is needed.

In all functions, `tokenizer_path` points to a byte-level BPE file for the tokenizers library. Null text is
treated as empty, texts of any length are counted in full, rows are processed independently regardless of id,
other columns are ignored, and empty input produces empty output.
"""

from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.llm.batches import Batches, split_batches, sizes_to_offsets
from searoom.llm.prefix_bpe import PrefixCounter
from searoom.llm.segments import (
    BATCH_BYTES,
    make_segment_mapper,
    read_tokenizer,
    sanitize_texts,
)

_SEGMENTS_PER_STEP = 20_000


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's doc_id and prefix_tokens, where element n is the token count of the first n characters."""

    def build_columns(_: pa.Array, prefix_counts: Iterator[np.ndarray]) -> dict:
        return {"prefix_tokens": pa.array(prefix_counts, pa.list_(pa.int32()))}

    return _map_prefix_counts(
        docs, tokenizer_path, build_columns, "prefix_tokens array<int>"
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Return each row's doc_id, n_bytes, n_tokens and fit_chars (the longest prefix length within each budget)."""

    def build_columns(texts: pa.Array, prefix_counts: Iterator[np.ndarray]) -> dict:
        totals, fit_chars = zip(
            *(
                (counts[-1], [_longest_prefix_length(counts, n) for n in budgets])
                for counts in prefix_counts
            )
        )
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": pa.array(totals, pa.int64()),
            "fit_chars": pa.array(fit_chars, pa.list_(pa.int32())),
        }

    return _map_prefix_counts(
        docs,
        tokenizer_path,
        build_columns,
        "n_bytes long, n_tokens long, fit_chars array<int>",
    )


def truncate_to_tokens(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Return each row's doc_id and text, truncated to the longest prefix that encodes to at most `budget` tokens."""

    def build_columns(texts: pa.Array, prefix_counts: Iterator[np.ndarray]) -> dict:
        return {
            "text": texts,
            "fit": pa.array(
                [_longest_prefix_length(counts, budget) for counts in prefix_counts],
                pa.int32(),
            ),
        }

    with_lengths = _map_prefix_counts(
        docs, tokenizer_path, build_columns, "text string, fit int"
    )
    return with_lengths.select("doc_id", F.left("text", "fit").alias("text"))


def _map_prefix_counts(
    docs: DataFrame,
    tokenizer_path: str,
    build_columns: Callable[[pa.Array, Iterator[np.ndarray]], dict],
    schema: str,
) -> DataFrame:
    """Return doc_id and the columns that `build_columns` derives from each batch of texts and their prefix counts."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    # Validate the tokenizer on the driver, so that an unsupported file fails here rather than in every task.
    PrefixCounter(tokenizer_json)
    get_deltas = make_segment_mapper(
        docs.sparkSession,
        tokenizer_json,
        lambda json_str: partial(_token_count_deltas, PrefixCounter(json_str)),
    )

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, BATCH_BYTES):
            prefix_counts = (
                np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)
                for deltas in get_deltas(batch["text"])
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | build_columns(batch["text"], prefix_counts)
            )

    return sanitize_texts(docs).mapInArrow(process_batches, f"doc_id long, {schema}")


def _token_count_deltas(counter: PrefixCounter, segments: pa.Array) -> pa.Array:
    """Return each segment's per-character token count deltas. Their cumulative sum gives a text's prefix counts."""
    order = pc.sort_indices(segments)
    sorted_segments = segments.take(order)
    counts = array("i")
    for start in range(0, len(sorted_segments), _SEGMENTS_PER_STEP):
        for segment in sorted_segments.slice(start, _SEGMENTS_PER_STEP).to_numpy(
            zero_copy_only=False
        ):
            counts.fromlist(counter.counts(segment))
    counts = np.array(counts, np.int32)
    # Only a segment's empty prefix has zero tokens, so this drops the deltas across segment boundaries.
    deltas = np.diff(counts)[counts[1:] > 0]
    offsets = sizes_to_offsets(pc.utf8_length(sorted_segments).to_numpy())
    return pa.LargeListArray.from_arrays(offsets, deltas).take(pc.sort_indices(order))


def _longest_prefix_length(counts: np.ndarray, budget: int) -> int:
    return len(counts) - 1 - int(np.argmax((counts <= max(budget, 0))[::-1]))
