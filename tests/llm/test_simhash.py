"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute force."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from searoom.llm import queries
from searoom.llm.hamming_trie import label_connected_components
from searoom.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from searoom.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, to_sorted_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance, mask=0):
    """Label each fingerprint with the lowest index in its connected component."""
    diff_bits = fingerprints[:, None] ^ fingerprints
    adjacency = (np.bitwise_count(diff_bits) <= max_distance) & (diff_bits & mask == 0)
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels


def make_clustered_fingerprints(seed, count, flip_probability):
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 1 << 64, 4, np.uint64)
    flips = (
        np.packbits(rng.random((count, 64)) < flip_probability, axis=1)
        .view(np.uint64)
        .ravel()
    )
    return rng.choice(centres, count) ^ flips


@pytest.mark.parametrize(
    ("budget", "mask"), [(0, 0), (2, 0), (4, 0), (4, 0xFF00), (7, 0xF00000000000000F)]
)
def test_trie_join_components_match_all_pairs_comparison(budget, mask):
    fingerprints = np.random.default_rng(0).permutation(
        np.unique(make_clustered_fingerprints(budget, 1500, 0.08))
    )
    labels = label_connected_components(fingerprints, mask, budget)
    expected = reference_components(fingerprints, budget, mask)
    assert len(set(zip(labels, expected))) == len(set(labels)) == len(set(expected))


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(count):
    rng = np.random.default_rng(0)
    masks = build_block_masks(count, 4)
    for _ in range(500):
        diff_bits = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(diff_bits & mask == 0 for mask in masks)
    assert count >> min(mask.bit_count() for mask in masks) <= 512


def test_splitting_oversized_subtries_preserves_components(spark, without_broadcasts):
    fingerprints = make_clustered_fingerprints(1, 1200, 0.06)
    df = spark.createDataFrame(
        enumerate(fingerprints.view(np.int64).tolist()), "doc_id long, fingerprint long"
    )
    groups = group_fingerprints(df, 4, trie_leaves=40).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == reference_components(
        fingerprints, 4
    ).tolist()


def test_edge_case_rows(spark):
    groups = find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)).collect()
    canonical_ids = {2: 1, 3: 1, 7: 6}
    expected = [
        (doc_id, reference_fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        (doc_id, signed_hash % (1 << 64), group)
        for doc_id, signed_hash, group in groups
    ) == to_sorted_tuples(expected)


def test_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 3000)
    expected = [(3, text), (9, generate_text(2, 3000)), (None, text)]
    deduped_df = drop_near_duplicates(
        documents(spark, [*expected, (3, text), (4, text.upper()), (5, f"{text} more")])
    )
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(documents(spark, expected))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    doc_rows = read_table(spark, small_data, "documents").orderBy("doc_id").collect()
    fingerprints = [reference_fingerprint(doc.text) for doc in doc_rows]
    groups = reference_components(np.array(fingerprints, np.uint64), 4)
    expected = [
        (doc.doc_id, f"{value:016x}", doc_rows[group].doc_id)
        for doc, value, group in zip(doc_rows, fingerprints, groups)
    ]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, small_data)
    ) == to_sorted_tuples(expected)
