"""Score texts with an n-gram language model whose counts are looked up in Bloom filters.

Filters within a size threshold are broadcast, so scoring needs no shuffle. Larger filters stay sharded,
and the distinct keys of each block of texts are shuffled to them. Both strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.functions.columns import total
from searoom.llm.batches import (
    Batches,
    sizes_to_offsets,
    find_run_starts,
    limit_arrow_batch_bytes,
)
from searoom.llm.documents import with_binary_text, select_keyed_texts
from searoom.llm.log_bloom import LogBloom
from searoom.llm.ngram_counts import (
    NgramCounts,
    Ngrams,
    iter_shard_slices,
    lookup_word_counts,
    assign_shards,
)
from searoom.operators.copies import collapse_duplicates, expand_duplicates
from searoom.storage.scratch import materialize, shuffle_cleanup

MAX_BROADCAST_BYTES = 256 << 20

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_ROUTING_KEY = ("shard", "lane")
_BATCH_BYTES = 2 << 20
# Key lookups are deduplicated per block. Each row adds a fixed overhead, even if its text is empty.
_BLOCK_BYTES = 5 << 20
_BYTES_PER_ROW = 32
# Blocks are scored in up to this many waves, so only one wave's keys are on disk at a time.
_TASK_WAVES = 3

# The concatenated filters, each shard's cell offset and size, and each shard's words and word counts.
MergedShards = tuple[bytearray, np.ndarray, dict[int, list[bytes]]]
# Lookup results for an array of keys: their Bloom filter levels and, for unigrams, their exact counts.
ProbeResults = tuple[np.ndarray, np.ndarray]
Probe = Callable[[np.ndarray, int], ProbeResults]
Scorer = Callable[[pa.RecordBatch, Probe], pa.RecordBatch]


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolated smoothing, which gives more weight to more frequent contexts.

    For a context with count c, its relative frequencies get weight max_weight * c / (c + half_trust),
    and the next shorter context gets the remainder. `word_prior` is added to each unigram count.
    """

    max_weight: float = 0.6
    half_trust: float = 200.0
    word_prior: float = 0.1


def score_texts(
    docs: DataFrame,
    counts: NgramCounts,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for each input row.

    score is the text's log10 probability under the model. base_score uses only exact unigram counts, as a
    baseline for the higher-order n-grams. All out-of-vocabulary words count as one event. Texts are never
    truncated, and a null or empty text consists of just the end token. Rows are scored independently,
    regardless of id. Other columns are ignored, and empty input produces empty output.
    """
    texts = with_binary_text(select_keyed_texts(docs)).drop("text_hash")
    scorer = _make_scorer(counts, smoothing)
    if counts.stored_bytes <= broadcast_bytes:
        return _score_by_broadcast(texts, counts, scorer)
    return _score_by_shuffle(texts, counts, scorer)


def _make_scorer(counts: NgramCounts, smoothing: Smoothing) -> Scorer:
    """Return a batch scorer that takes a probe for looking up the sorted, distinct keys of one n-gram length."""
    order = counts.order
    bloom = counts.bloom
    prior = smoothing.word_prior
    exact_total = counts.tokens + prior * (counts.vocabulary + 1)
    rounded_total = counts.rounded_tokens + prior * (counts.vocabulary + 1)

    def score_batch(batch: pa.RecordBatch, probe: Probe) -> pa.RecordBatch:
        def lookup_counts(
            keys: np.ndarray, length: int
        ) -> tuple[np.ndarray, np.ndarray]:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            levels, word_counts = probe(unique_keys, length)
            return bloom.estimates(levels)[inverse], (
                word_counts[inverse] if length == 1 else word_counts
            )

        ngrams = Ngrams.of(batch["text"].to_pylist(), order)
        unigram_counts, exact_counts = lookup_counts(ngrams.keys[0], 1)
        ngram_counts = unigram_counts
        probs = (unigram_counts + prior) / rounded_total
        for length, keys in enumerate(ngrams.keys[1:], 2):
            context_counts = ngrams.previous(ngram_counts, unigram_counts)
            # An n-gram cannot be more frequent than its prefix or suffix, so capping corrects some overestimates.
            ngram_counts = np.minimum(
                lookup_counts(keys, length)[0], np.minimum(ngram_counts, context_counts)
            )
            weight_per_count = smoothing.max_weight / (
                context_counts + smoothing.half_trust
            )
            probs = (
                weight_per_count * ngram_counts
                + (1 - weight_per_count * context_counts) * probs
            )
        starts = ngrams.starts()
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": ngrams.tokens_per_text,
                "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10((exact_counts + prior) / exact_total), starts
                ),
                "score": np.add.reduceat(np.log10(np.minimum(probs, 1)), starts),
            }
        )

    return score_batch


def _merge_shards(shards: Iterable[tuple], n_shards: int) -> MergedShards:
    """Concatenate the filters from the shard table's rows so that all keys can be probed in one call."""
    # Shards without any n-grams share an empty single-cell filter.
    filters = bytearray(8)
    extents = np.tile(np.array([0, 1], np.uint64), (n_shards, 1))
    vocab_by_shard = {}
    for shard, filter_bytes, *vocabulary in shards:
        extents[shard], vocab_by_shard[shard] = (
            len(filters) // 8,
            len(filter_bytes) // 8,
        ), vocabulary
        filters += filter_bytes
    return filters, extents, vocab_by_shard


def _score_by_broadcast(
    texts: DataFrame, counts: NgramCounts, scorer: Scorer
) -> DataFrame:
    bloom = counts.bloom
    n_shards = counts.n_shards
    shard_rows = counts.shards.toLocalIterator(prefetchPartitions=True)
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        _merge_shards(shard_rows, n_shards)
    )

    def probe(keys: np.ndarray, length: int) -> ProbeResults:
        filters, extents, vocab_by_shard = broadcast_shards.value
        word_counts = np.zeros(len(keys) if length == 1 else 0, np.int64)
        for shard, span in iter_shard_slices(keys, n_shards) if length == 1 else ():
            word_counts[span] = lookup_word_counts(
                *vocab_by_shard.get(shard, (b"", b"")), keys[span]
            )
        return (
            bloom.read(filters, keys, extents[assign_shards(keys, n_shards)]),
            word_counts,
        )

    def score_batches(batches: Batches) -> Batches:
        return (scorer(batch, probe) for batch in batches if len(batch))

    # Materialize the scores eagerly so that the executors can release the broadcast filters.
    with limit_arrow_batch_bytes(texts.sparkSession, _BATCH_BYTES):
        scores = materialize(texts.mapInArrow(score_batches, _SCORE_SCHEMA), "scores")
    broadcast_shards.destroy()
    return scores


def _score_by_shuffle(
    texts: DataFrame, counts: NgramCounts, scorer: Scorer
) -> DataFrame:
    """Score texts in blocks assigned by content hash, so a retried task requests the same keys."""
    spark = texts.sparkSession
    text_bytes = texts.agg(total(F.length("text") + _BYTES_PER_ROW)).first()[0]
    n_blocks = max(
        math.ceil(text_bytes / _BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    n_waves = min(n_blocks // spark.sparkContext.defaultParallelism, _TASK_WAVES)
    blocks_per_wave = math.ceil(n_blocks / n_waves)
    bucket = F.pmod(F.xxhash64("doc_id", "text"), n_waves * blocks_per_wave)
    wave_scores = []
    for wave in range(n_waves):
        blocks = texts.filter(bucket % n_waves == wave).withColumn(
            "block", (bucket / n_waves).cast("int")
        )
        with shuffle_cleanup(spark):
            wave_scores.append(
                materialize(
                    _score_blocks(blocks, blocks_per_wave, counts, scorer), "scores"
                )
            )
    return expand_duplicates(reduce(DataFrame.unionByName, wave_scores))


def _score_blocks(
    texts: DataFrame, n_blocks: int, counts: NgramCounts, scorer: Scorer
) -> DataFrame:
    """Return the scores of each distinct row, with its number of occurrences in `copies`.

    Responses are in key order and omit the keys, so most take a single byte. When there are more blocks
    than shards, each shard is replicated across salt values (`lane`) to bound the lookups per task.
    """
    order = counts.order
    bloom = counts.bloom
    n_shards = counts.n_shards
    n_replicas = math.ceil(n_blocks / n_shards)

    def build_requests(block: pa.Table) -> pa.Table:
        block_id, requests = block["block"][0].as_py(), []
        for length, keys in enumerate(
            Ngrams.of(block["text"].to_pylist(), order).keys, 1
        ):
            keys = np.sort(keys)
            keys = keys[find_run_starts(keys)]
            requests += [
                (block_id, shard, length, keys[span].tobytes())
                for shard, span in iter_shard_slices(keys, n_shards)
            ]
        return pa.table(list(zip(*requests)), ["block", "shard", "length", "keys"])

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        # A shard without any n-grams has no row, so treat it as an empty single-cell filter.
        shard_row = (
            shard.to_pylist()[0]
            if len(shard)
            else {"filter": bytes(8), "words": b"", "word_counts": b""}
        )
        keys = _concat_buffers(requests["keys"], np.uint64)
        sizes = pc.binary_length(requests["keys"]).to_numpy() // 8
        is_unigram = requests["length"].to_numpy() == 1
        word_counts = lookup_word_counts(
            shard_row["words"],
            shard_row["word_counts"],
            keys[np.repeat(is_unigram, sizes)],
        )
        return (
            requests.select(["block", "shard", "length"])
            .append_column(
                "levels",
                _split_into_buffers(bloom.read(shard_row["filter"], keys), sizes),
            )
            .append_column(
                "word_counts",
                _split_into_buffers(word_counts.astype(np.int64), sizes * is_unigram),
            )
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        def probe(_: np.ndarray, length: int) -> ProbeResults:
            shard_responses = responses.filter(
                responses["length"].to_numpy() == length
            ).sort_by("shard")
            return _concat_buffers(
                shard_responses["levels"], np.uint8
            ), _concat_buffers(shard_responses["word_counts"], np.int64)

        (batch,) = block.combine_chunks().to_batches()
        return pa.table(scorer(batch, probe).append_column("copies", batch["copies"]))

    blocks = collapse_duplicates(
        texts.repartitionById(n_blocks, "block"), ["block", "doc_id", "text"]
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "block long, shard long, length long, keys binary"
    )
    requests = requests.withColumn("lane", (F.col("block") % n_replicas).cast("int"))
    replicas = counts.shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    requests, replicas = (
        df.repartition(n_blocks, *_ROUTING_KEY).groupBy(*_ROUTING_KEY)
        for df in (requests, replicas)
    )
    responses = requests.cogroup(replicas).applyInArrow(
        probe_shard,
        "block long, shard long, length long, levels binary, word_counts binary",
    )
    responses = responses.withColumn(
        "block", F.col("block").cast("int")
    ).repartitionById(n_blocks, "block")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, f"{_SCORE_SCHEMA}, copies long")
    )


def _concat_buffers(buffers: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), kind)


def _split_into_buffers(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = pairwise(sizes_to_offsets(sizes).tolist())
    return pa.array([values[start:end].tobytes() for start, end in bounds], pa.binary())
