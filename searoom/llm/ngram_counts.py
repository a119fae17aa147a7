"""Count a corpus's n-grams and store the counts in log-frequency Bloom filters.

Tasks pre-aggregate the n-grams of each batch and shuffle them as 64-bit hashes to shards of bounded size,
so a frequent n-gram produces only one entry per batch. Rare n-grams are not pruned. Each shard also stores
exact unigram counts, which distinguish known words from out-of-vocabulary ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.functions.columns import total
from searoom.llm.batches import (
    Batches,
    find_run_starts,
    mix64,
    limit_arrow_batch_bytes,
    hash_words,
)
from searoom.llm.documents import with_binary_text, select_keyed_texts
from searoom.llm.log_bloom import LogBloom
from searoom.storage.scratch import materialize, shuffle_cleanup

_BATCH_BYTES = 5 << 20
# Words never contain spaces, so this token cannot collide with one.
_END_TOKEN = b"<end of text>"
# Each shard is sized to hold the n-grams of a single order from roughly this much text.
_SHARD_TEXT_BYTES = 10 << 20
_MIN_SHARDS = 8


@dataclass(frozen=True)
class NgramCounts:
    """A materialized shard table (shard, filter, words, word_counts) and the metadata needed to query it."""

    shards: DataFrame
    n_shards: int
    stored_bytes: int
    order: int
    bloom: LogBloom
    tokens: int
    vocabulary: int
    # Sum of the unigram counts after quantization.
    rounded_tokens: float


@dataclass(frozen=True)
class Ngrams:
    """Hash keys of the n-grams ending at each token in a batch of texts, with one array per order."""

    tokens_per_text: np.ndarray
    keys: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes], order: int) -> "Ngrams":
        """Build n-gram keys from each text's ASCII-lowercased words, followed by an end token."""
        hashes = [hash_words([*text.lower().split(), _END_TOKEN]) for text in texts]
        ngrams = cls(
            np.array([len(tokens) for tokens in hashes]), [np.concatenate(hashes)]
        )
        for length in range(1, order):
            context_keys = ngrams.previous(ngrams.keys[-1], ngrams.keys[0])
            ngrams.keys.append(mix64(context_keys + length) + ngrams.keys[0])
        return ngrams

    def starts(self) -> np.ndarray:
        """Return the offset of each text's first token."""
        return np.cumsum(self.tokens_per_text) - self.tokens_per_text

    def previous(
        self, ngram_values: np.ndarray, unigram_values: np.ndarray
    ) -> np.ndarray:
        """Lag the n-gram values by one token. Each text's first token gets the end token's unigram value."""
        lagged = np.roll(ngram_values, 1)
        lagged[self.starts()] = unigram_values[-1]
        return lagged


def count_ngrams(
    docs: DataFrame, order: int = 2, bloom: LogBloom = LogBloom()
) -> NgramCounts:
    """Count the n-grams of 1 to `order` tokens across all texts, with no limit on text length.

    All rows are counted, including duplicates and rows with a null id. A null text is treated as empty and
    contributes only its end token. Other columns are ignored, and empty input produces an empty model.
    """
    texts = with_binary_text(select_keyed_texts(docs)).select("text")
    text_bytes = texts.agg(total(F.length("text"))).first()[0]
    n_shards = max(math.ceil(text_bytes * order / _SHARD_TEXT_BYTES), _MIN_SHARDS)

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            for length, keys in enumerate(
                Ngrams.of(batch["text"].to_pylist(), order).keys, 1
            ):
                keys, counts = np.unique(keys, return_counts=True)
                counts = counts.astype(np.uint32)
                rows = [
                    (shard, length, keys[span].tobytes(), counts[span].tobytes())
                    for shard, span in iter_shard_slices(keys, n_shards)
                ]
                yield pa.record_batch(
                    list(zip(*rows)), ["shard", "length", "keys", "counts"]
                )

    def build_shard(key: tuple, partial_counts: pa.Table) -> pa.Table:
        is_unigram = partial_counts["length"].to_numpy() == 1
        word_keys, word_counts = _merge_counts(partial_counts.filter(is_unigram))
        higher_order_keys, higher_order_counts = _merge_counts(
            partial_counts.filter(~is_unigram)
        )
        levels = bloom.levels(np.concatenate([word_counts, higher_order_counts]))
        shard_row = {
            "shard": key[0].as_py(),
            "filter": bloom.build(
                np.concatenate([word_keys, higher_order_keys]), levels
            ),
            "words": word_keys.tobytes(),
            "word_counts": word_counts.astype(
                np.min_scalar_type(word_counts.max(initial=0))
            ).tobytes(),
            "tokens": int(word_counts.sum()),
            "rounded_tokens": float(bloom.estimates(levels[: len(word_keys)]).sum()),
        }
        return pa.Table.from_pylist([shard_row])

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "shard long, length long, keys binary, counts binary"
    )
    partial_counts = partial_counts.withColumn(
        "shard", F.col("shard").cast("int")
    ).repartitionById(n_shards, "shard")
    shards = partial_counts.groupBy("shard").applyInArrow(
        build_shard,
        "shard long, filter binary, words binary, word_counts binary, tokens long, rounded_tokens double",
    )
    with limit_arrow_batch_bytes(docs.sparkSession, _BATCH_BYTES), shuffle_cleanup(
        docs.sparkSession
    ):
        shards = materialize(shards, "ngrams")
    stored_bytes, n_tokens, word_bytes, rounded_tokens = shards.agg(
        total(F.length("filter") + F.length("words") + F.length("word_counts")),
        total("tokens"),
        total(F.length("words")),
        total("rounded_tokens"),
    ).first()
    shards = shards.select("shard", "filter", "words", "word_counts")
    return NgramCounts(
        shards,
        n_shards,
        stored_bytes,
        order,
        bloom,
        n_tokens,
        word_bytes // 8,
        rounded_tokens,
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each key to a shard by range partitioning."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def iter_shard_slices(keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Iterate over (shard, slice) pairs that split `keys` by shard. The keys must be sorted."""
    shards = assign_shards(keys, n_shards)
    starts = find_run_starts(shards).tolist()
    return zip(shards[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def lookup_word_counts(
    words: bytes, word_counts: bytes, keys: np.ndarray
) -> np.ndarray:
    """Return each key's exact unigram count in a shard, or 0 if the key is absent."""
    word_keys = np.frombuffer(words, np.uint64)
    if not len(word_keys):
        return np.zeros(len(keys), np.int64)
    counts = np.frombuffer(word_counts, f"u{len(word_counts) // len(word_keys)}")
    indices = np.minimum(np.searchsorted(word_keys, keys), len(word_keys) - 1)
    return np.where(word_keys[indices] == keys, counts[indices], 0)


def _merge_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by key, returning the sorted distinct keys and their totals."""
    keys = np.frombuffer(b"".join(partial_counts["keys"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(partial_counts["counts"].to_pylist()), np.uint32)
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.add.reduceat(counts[order], run_starts, dtype=np.int64)
