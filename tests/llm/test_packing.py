"""Tests for dominance reduction against optimal packings, and packed sequences against the tokenizers library."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from searoom.llm import queries
from searoom.llm.bin_plan import extract_dominant_bins, plan_bins
from searoom.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from searoom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from searoom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    load_reference_tokenizer,
    to_sorted_tuples,
)


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    options = [(*rooms, capacity - sizes[0])]
    options += [
        (*rooms[:n], residual - sizes[0], *rooms[n + 1 :])
        for n, residual in enumerate(rooms)
        if residual >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(option))) for option in options
    )


def pack_into_bins(sizes, capacity):
    bins = defaultdict(list)
    for size, first_bin, n_bins, per_bin, offset in plan_bins(Counter(sizes), capacity):
        for bin_id in range(first_bin, first_bin + n_bins):
            assert sum(bins[bin_id]) == offset
            bins[bin_id] += [size] * per_bin
    assert sorted(bins) == list(range(len(bins)))
    return list(bins.values())


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = load_reference_tokenizer(tokenizer_name)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(0), set()
    for _ in range(400):
        sizes = sorted(
            (rng.randint(rng.choice([2, 7, 9]), 24) for _ in range(9)), reverse=True
        )
        counts = np.bincount(sizes, minlength=36)
        dominant_bins = list(extract_dominant_bins(counts))
        remaining = tuple(np.repeat(np.arange(36), counts)[::-1].tolist())
        assert sum(n_bins for _, n_bins in dominant_bins) + fewest_bins(
            remaining, 35
        ) == fewest_bins(tuple(sizes), 35)
        set_sizes |= {len(items) for items, _ in dominant_bins}
    assert set_sizes == {1, 2, 3}


def test_remaining_items_are_packed_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(1, 45) for _ in range(200)] + [
            rng.randint(50, 100) for _ in range(20)
        ]
        counts, residuals = np.bincount(sizes, minlength=101), []
        dominant_loads = [
            sum(items)
            for items, n_bins in extract_dominant_bins(counts)
            for _ in range(n_bins)
        ]
        for size in np.repeat(np.arange(101), counts)[::-1]:
            residuals += [100] * all(residual < size for residual in residuals)
            residuals[
                residuals.index(
                    min(residual for residual in residuals if residual >= size)
                )
            ] -= size
        bins = pack_into_bins(sizes, 100)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert sorted(map(sum, bins)) == sorted(
            dominant_loads + [100 - residual for residual in residuals]
        )


def test_bin_plan_stays_small_for_a_trillion_items():
    histogram = {size: 10**12 // (size + 50) // 4 for size in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    lower_bound = sum(size * count for size, count in histogram.items()) / 1024
    assert (
        len(plan) < 10_000
        and max(entry.first_bin + entry.bins for entry in plan) < 1.001 * lower_bound
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name):
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, EDGE_CASE_ROWS), name, 64, 1), 64
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    chunks = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert to_sorted_tuples(chunks) == to_sorted_tuples(
        reference_chunks(EDGE_CASE_ROWS, name, 64)
    )
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == sum(len(chunk[-1]) for chunk in chunks)


def test_preserves_extra_columns_and_rejects_lengths_over_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 5, "a", "b")], ["doc_id", "piece", "length", "size", "rank"]
    )
    assert to_sorted_tuples(pack_pieces(pieces_df, 5)) == [(1, 0, 5, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="length of 5"):
        pack_pieces(pieces_df, 4)


def test_empty_input(spark):
    assert queries.build_packing_manifest(documents(spark, [])).isEmpty()


def test_query_packing_is_exact_contiguous_and_near_optimal(spark, small_data):
    doc_rows = (
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    rows = queries.sequence_packing(spark, small_data).orderBy("offset").collect()
    expected = (
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(doc_rows, PACKING_TOKENIZER, 4096)
    )
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    seq_lengths = Counter()
    for row in rows:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) <= 4096
        and len(seq_lengths) <= math.ceil(seq_lengths.total() / 4096) + 1
    )
