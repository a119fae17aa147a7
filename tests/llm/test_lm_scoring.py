"""Tests for the Bloom filter language model, checked against exact counts and on held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from searoom.llm import lm_scoring, queries
from searoom.llm.lm_scoring import Smoothing, score_texts
from searoom.llm.log_bloom import LogBloom
from searoom.llm.ngram_counts import count_ngrams
from searoom.sources.tables import read_table
from tests.effort import collect_job_metrics
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples

HIGH_PRECISION_BLOOM = LogBloom(bits_per_event=64, probes=7)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_base_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(n > 0 for n in freqs), sum(
            math.log10((n + 0.1) / total) for n in freqs
        )


def assert_base_scores(actual, expected):
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3] == pytest.approx(
            expected_row[3]
        )


def test_bloom_levels_are_never_underestimated_and_rarely_overestimated():
    rng, bloom = np.random.default_rng(0), LogBloom()
    keys = rng.integers(0, 1 << 64, 100_000, np.uint64)
    counts = rng.zipf(1.5, 100_000) - 1
    levels = bloom.levels(counts)
    filter_bytes = bloom.build(keys, levels)
    errors = bloom.read(filter_bytes, keys) - levels
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.012
        and (errors > 1).mean() < 0.0005
    )
    assert bloom.estimates(levels) == pytest.approx(counts, rel=0.25)
    assert len(filter_bytes) <= levels.sum() * bloom.bits_per_event / 8 + 8


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_formula_on_quantized_counts(spark, order):
    rng = np.random.default_rng(order)
    smoothing = Smoothing()
    rows = [
        (n, " ".join(rng.choice(list("aAbcd"), rng.integers(0, 30))))
        for n in range(200)
    ]

    def iter_ngrams(text):
        padded = [None, *tokenize(text)]
        for end in range(2, len(padded) + 1):
            yield [(n, *padded[max(end - n, 0) : end]) for n in range(1, order + 1)]

    exact = Counter(
        key for _, text in rows[20:] for keys in iter_ngrams(text) for key in keys
    )
    quantized = Counter(
        dict(
            zip(
                exact,
                HIGH_PRECISION_BLOOM.estimates(
                    HIGH_PRECISION_BLOOM.levels(np.array(list(exact.values())))
                ),
            )
        )
    )
    unigram_counts = [count for key, count in quantized.items() if key[0] == 1]
    expected = Counter()
    for doc_id, text in rows:
        histories = [(1, None)] * order
        for keys in iter_ngrams(text):
            probability = (quantized[keys[0]] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
            for history, key in zip(histories, keys[1:]):
                weight = (
                    smoothing.max_weight
                    * quantized[history]
                    / (quantized[history] + smoothing.half_trust)
                )
                probability += weight * (
                    quantized[key] / max(quantized[history], 1) - probability
                )
            expected[doc_id] += math.log10(probability)
            histories = keys
    scores_df = score_texts(
        documents(spark, rows),
        count_ngrams(documents(spark, rows[20:]), order, HIGH_PRECISION_BLOOM),
    )
    assert dict(scores_df.select("doc_id", "score").collect()) == pytest.approx(
        dict(expected)
    )


def test_edge_case_scores_match_with_and_without_broadcast(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    counts = count_ngrams(documents(spark, EDGE_CASE_ROWS[:-2]))
    scores = score_texts(docs_df, counts).collect()
    assert_base_scores(
        scores, reference_base_scores(EDGE_CASE_ROWS[:-2], EDGE_CASE_ROWS)
    )
    assert to_sorted_tuples(
        score_texts(docs_df, counts, broadcast_bytes=0)
    ) == to_sorted_tuples(scores)


def test_disk_usage_without_broadcast_is_under_twice_text_size(spark):
    # Synthetic texts with Zipf-distributed word frequencies, as in natural language.
    rng = np.random.default_rng(3)
    rows = [
        (n, " ".join(f"word{rank}" for rank in rng.zipf(1.5, 100))) for n in range(4000)
    ]
    docs_df = documents(spark, rows)
    counts = count_ngrams(docs_df)
    metrics = collect_job_metrics(
        spark, lambda: score_texts(docs_df, counts, broadcast_bytes=0).collect()
    )
    assert metrics.disk_bytes < 2 * sum(len(text) for _, text in rows)


@pytest.mark.parametrize("learned_from", [0, 200])
def test_partitioned_scoring_with_small_blocks_matches_broadcast_scoring(
    spark, monkeypatch, learned_from
):
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", 600)
    rng = np.random.default_rng(4)
    rows = [
        (n, " ".join(rng.choice(list("abcdefg"), rng.integers(0, 30))))
        for n in range(300)
    ]
    docs_df = documents(spark, rows + rows[:5])
    counts = count_ngrams(documents(spark, rows[:learned_from]), order=3)
    assert to_sorted_tuples(
        score_texts(docs_df, counts, broadcast_bytes=0)
    ) == to_sorted_tuples(score_texts(docs_df, counts))


def test_empty_input(spark):
    empty_counts = count_ngrams(documents(spark, []))
    assert score_texts(documents(spark, []), empty_counts).isEmpty()
    assert to_sorted_tuples(
        score_texts(documents(spark, [(1, "a b")]), empty_counts)
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_query_has_exact_base_scores_and_outperforms_baseline_on_held_out_texts(
    spark, small_data
):
    doc_rows = (
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    train_rows = [row for row in doc_rows if zlib.crc32(str(row.doc_id).encode()) % 10]
    rows = queries.language_model_scores(spark, small_data).collect()
    assert_base_scores(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows],
        reference_base_scores(train_rows, doc_rows),
    )
    assert {row.doc_id for row in rows if not row.held_out} == {
        row.doc_id for row in train_rows
    }
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(row.text)) for row in train_rows)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
