"""Remove passages that occur in an earlier document, using super-k-mer partitioning.

The minimiser of a window of words is the smallest hash of the short n-grams inside it. Identical windows
have the same minimiser, and adjacent windows usually do too. Each run of such adjacent windows (a
super-k-mer) is shuffled to its minimiser's bucket as one string, which costs about three copies of each word
instead of one per window. Within a bucket, windows are sorted by their words, so matching is exact.

Bucket sizes are computed before any text is shuffled. A bucket used by only one document has no duplicates
and is skipped. An oversized bucket is salted into sub-buckets (lanes), and the first occurrences from each
lane are then compared by SHA-256 in a second pass.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searoom.llm.batches import (
    Batches,
    split_batches,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    hash_words,
)
from searoom.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    with_binary_text,
    join_findings,
    select_keyed_texts,
)
from searoom.llm.skew import lookup
from searoom.storage.scratch import materialize

# Buckets whose super-k-mers total more words than this are salted into multiple lanes.
WORDS_PER_LANE = 25_000

_MINIMISER_WORDS = 6
_BATCH_BYTES = 1 << 20
_WINDOWS_PER_RUN = 1024
_WINDOWS_PER_SORT = 50_000

_DUPLICATE_SPAN_SCHEMA = (
    "doc_id long, text_hash long, starts array<int>, words int, digest binary"
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "text": pa.binary(),
    }
)


def drop_repeated_passages(
    docs: DataFrame, window_size: int = 50, words_per_lane: int = WORDS_PER_LANE
) -> DataFrame:
    """Return doc_id, n_words, n_removed, the removed `spans` and the deduplicated `text` for each input row.

    A word is removed if it is in a window of `window_size` words that also occurs in a document with a smaller
    id. Windows are matched against the original input. Spans are disjoint [`start`, `end`) ranges of word
    positions, and the remaining words are joined by single spaces. `words_per_lane` affects only the query plan.

    Texts are never truncated, and null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    super_kmers = _build_super_kmers(texts, window_size, words_per_lane)
    partitioned = super_kmers.repartition("minimiser", "lane").sortWithinPartitions(
        "minimiser", "lane"
    )

    def find_duplicates(batches: Batches) -> Batches:
        for batch in _rebatch_by_bucket(batches):
            yield from _find_duplicate_spans(batch, window_size)

    candidates = partitioned.mapInArrow(find_duplicates, _DUPLICATE_SPAN_SCHEMA)
    # Rows without a digest are confirmed duplicates. The rest list a window's positions in one lane's earliest document.
    is_confirmed = F.col("digest").isNull()
    digest_window = Window.partitionBy("digest", F.when(is_confirmed, F.col("doc_id")))
    span = F.struct("start", (F.col("start") + F.col("words")).alias("end"))
    duplicate_spans = (
        candidates.withColumn("first_doc", F.min("doc_id").over(digest_window))
        .where(is_confirmed | (F.col("doc_id") > F.col("first_doc")))
        .select(*DOC_KEY, F.explode("starts").alias("start"), "words")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    cleaned = with_binary_text(join_findings(texts, duplicate_spans)).mapInArrow(
        _remove_spans, from_arrow_schema(_CLEANED_SCHEMA)
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _build_super_kmers(
    texts: DataFrame, window_size: int, words_per_lane: int
) -> DataFrame:
    """Return the runs whose minimiser occurs in multiple documents, each with its `packed` words and lane."""

    def find_runs(batches: Batches) -> Batches:
        return (
            _find_minimiser_runs(batch, window_size)
            for batch in split_batches(batches, _BATCH_BYTES)
        )

    runs = with_binary_text(texts.where(F.col("doc_id").isNotNull())).mapInArrow(
        find_runs, "doc_id long, text_hash long, minimiser long, start int, windows int"
    )
    runs = materialize(runs, "runs")
    run_words = F.col("windows") + (window_size - 1)
    # One task merges the results of all lanes, so very large buckets use larger lanes to keep lane count <= lane size.
    n_lanes = F.ceil(
        F.sum(run_words) / F.greatest(F.lit(words_per_lane), F.sqrt(F.sum(run_words)))
    )
    shared_buckets = (
        runs.groupBy("minimiser")
        .agg(
            n_lanes.alias("lanes"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .where("is_shared")
    )
    salt = F.when(
        F.col("lanes") > 1, F.pmod(F.xxhash64("doc_id", "start"), "lanes") + 1
    ).otherwise(0)
    runs_by_doc = (
        lookup(runs, shared_buckets, ["minimiser"], "doc_id", "inner")
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_set(
                F.struct("minimiser", salt.alias("lane"), "start", "windows")
            ).alias("runs")
        )
    )
    words = F.slice("words", F.col("start") + 1, run_words)
    return (
        join_findings(texts, runs_by_doc, "inner")
        .select(
            *DOC_KEY,
            "runs",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(*DOC_KEY, "words", F.inline("runs"))
        .withColumn("packed", F.array_join(words, " ").cast("binary"))
        .drop("words")
    )


def _find_minimiser_runs(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Find runs of windows that share a minimiser, split at fixed intervals to stay short in repetitive text."""
    hashes = [hash_words(text.split()) for text in batch["text"].to_pylist()]
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    ngram_size = min(_MINIMISER_WORDS, window_size)
    ngram_hashes = word_hashes = np.concatenate(hashes)
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[offset:]

    counts = np.maximum(sizes - window_size + 1, 0)
    row_idx = np.repeat(np.arange(len(sizes)), counts)
    start = concat_ranges(np.zeros_like(counts), counts)
    minimisers = _sliding_minimum(ngram_hashes, window_size - ngram_size + 1)[
        sizes_to_offsets(sizes)[row_idx] + start
    ]
    run_starts = find_run_starts(row_idx, minimisers, start // _WINDOWS_PER_RUN)
    return _build_keyed_batch(
        batch,
        row_idx[run_starts],
        minimiser=minimisers[run_starts].view(np.int64),
        start=start[run_starts].astype(np.int32),
        windows=np.diff(run_starts, append=len(row_idx)).astype(np.int32),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup sorted super-k-mers into batches of bounded size without splitting a (minimiser, lane) group."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = find_run_starts(
            rows["minimiser"].to_numpy(), rows["lane"].to_numpy()
        )
        window_offsets = sizes_to_offsets(rows["windows"].to_numpy())[group_starts]
        boundaries = group_starts[find_run_starts(window_offsets // _WINDOWS_PER_SORT)]
        yield from (
            rows.slice(start, end - start) for start, end in pairwise(boundaries)
        )
        remainder = rows.slice(boundaries[-1])
    if remainder is not None:
        yield remainder


def _find_duplicate_spans(rows: pa.RecordBatch, window_size: int) -> Batches:
    """Yield spans that duplicate an earlier document and, with a digest, those that need a cross-lane check."""
    word_lists = pc.split_pattern(rows["packed"], b" ")
    words = word_lists.flatten()
    counts = rows["windows"].to_numpy()
    row_idx = np.repeat(np.arange(len(rows)), counts)
    start = concat_ranges(rows["start"].to_numpy(), counts)
    word_idx = concat_ranges(word_lists.offsets.to_numpy()[:-1], counts)

    # View each window's dictionary-encoded words as a single value, so that sorting groups identical windows.
    encoded = sliding_window_view(
        words.dictionary_encode().indices.to_numpy(), window_size
    )[word_idx]
    _, group_ids = np.unique(
        encoded.view(f"V{window_size * encoded.itemsize}").ravel(), return_inverse=True
    )
    doc_ids = rows["doc_id"].to_numpy()[row_idx]
    first_doc = np.full(len(group_ids), doc_ids.max())
    np.minimum.at(first_doc, group_ids, doc_ids)
    is_duplicate = doc_ids > first_doc[group_ids]

    def build_span_batch(
        window_idx: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, digests: list
    ) -> pa.RecordBatch:
        starts = pa.ListArray.from_arrays(
            np.append(offsets, len(window_idx)), start[window_idx].astype(np.int32)
        )
        columns = {
            "starts": starts,
            "words": sizes.astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
        return _build_keyed_batch(rows, row_idx[window_idx[offsets]], **columns)

    run_starts = find_run_starts(row_idx, is_duplicate)
    sizes = (np.diff(run_starts, append=len(row_idx)) + window_size - 1)[
        is_duplicate[run_starts]
    ]
    yield build_span_batch(
        run_starts[is_duplicate[run_starts]],
        np.arange(len(sizes)),
        sizes,
        [None] * len(sizes),
    )

    unresolved = np.flatnonzero(~is_duplicate & (rows["lane"].to_numpy()[row_idx] > 0))
    if len(unresolved):
        text_hashes = rows["text_hash"].to_numpy()[row_idx]
        unresolved = unresolved[
            np.lexsort([text_hashes[unresolved], group_ids[unresolved]])
        ]
        run_starts = find_run_starts(group_ids[unresolved], text_hashes[unresolved])
        content = b" ".join(rows["packed"].to_pylist())
        byte_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
        digests = [
            sha256(
                content[byte_offsets[i] : byte_offsets[i + window_size] - 1]
            ).digest()
            for i in word_idx[unresolved[run_starts]]
        ]
        yield build_span_batch(
            unresolved, run_starts, np.full(len(run_starts), window_size), digests
        )


def _build_keyed_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: source[name].take(rows) for name in DOC_KEY} | columns
    )


def _remove_spans(batches: Batches) -> Batches:
    """Merge each text's sorted spans where they overlap or are adjacent, and remove the words they cover."""
    for batch in split_batches(batches, _BATCH_BYTES):
        results = []
        for doc in batch.to_pylist():
            words = doc["text"].split()
            kept_words = []
            merged_spans = []
            end = 0
            for span in doc["spans"] or ():
                if span["start"] > end or not merged_spans:
                    kept_words += words[end : span["start"]]
                    merged_spans.append(span)
                end = merged_spans[-1]["end"] = max(end, span["end"])
            kept_words += words[end:]
            results.append(
                (
                    doc["doc_id"],
                    len(words),
                    len(words) - len(kept_words),
                    merged_spans,
                    b" ".join(kept_words),
                )
            )
        yield pa.record_batch(list(zip(*results)), schema=_CLEANED_SCHEMA)
