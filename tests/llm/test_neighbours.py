"""Tests for graph-based approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from searoom.llm import queries
from searoom.llm.neighbours import build_index, exact_search, compute_recall, search
from searoom.llm.pruned_graph import NO_NODE, build_graph, robust_prune, search_graph
from searoom.sources.tables import read_table
from tests.llm.corpus import (
    get_physical_plan,
    to_sorted_tuples,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_long_edges():
    points = np.array([[0, 0], [1, 0], [1.5, 0], [0, 2], [10, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, NO_NODE, 2, 1]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [
        [1, 3, NO_NODE, NO_NODE]
    ]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [
        [1, 3, 4, NO_NODE]
    ]


@pytest.mark.parametrize(
    "shape", ["even", "uneven lengths", "clusters", "a third nearly equal"]
)
def test_single_graph_recall_is_at_least_90_percent(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 48))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (2400, 1))
    elif shape == "clusters":
        vectors += 5 * rng.normal(size=(20, 48))[rng.integers(0, 20, 2400)]
    elif shape == "a third nearly equal":
        vectors[::3] = vectors[0] + vectors[::3] / 100
    beams = search_graph(vectors, build_graph(vectors, 32, 48, 1.2), vectors[-200:], 64)
    ground_truth = np.argsort(vectors[-200:] @ vectors.T)[:, -20:]
    assert (
        np.mean(
            [
                np.isin(true_ids, beam).mean()
                for true_ids, beam in zip(ground_truth, beams)
            ]
        )
        >= 0.9
    )


def test_multiple_shards_and_blocks_index_all_rows_and_maintain_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=400)
    queries_df = vectors_df.where(F.col("vec_id") % 50 == 0)
    assert sorted(
        n for row in index.nodes.select("vec_ids").collect() for n in row.vec_ids
    ) == list(range(1500))
    exact_df = exact_search(index, queries_df, 10)
    expected_ids = sorted(
        range(1, 1500), key=lambda n: (-sum(vectors[0] * vectors[n]), n)
    )[:10]
    assert [
        row.vec_id for row in exact_df.where("query_id = 0").orderBy("rank").collect()
    ] == expected_ids
    assert (
        compute_recall(search(index, queries_df, 10, block_queries=8), exact_df) >= 0.95
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 5.0]),
        (5, [2.0, -3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors_df = embeddings(
        spark,
        [
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [9.0, 9.0]),
            (20, [1.0] * 5000),
        ],
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert to_sorted_tuples(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 5, 2.0),
        (1, 4, 4, -1.0),
    ]


def test_id_with_multiple_vectors_is_ranked_once_by_max_score(spark):
    vectors_df = embeddings(
        spark,
        [
            *((1, [float(n), 0.0]) for n in range(10, 20)),
            (2, [2.0, 0.0]),
            (3, [1.0, 5.0]),
        ],
    )
    queries_df = embeddings(
        spark, [(9, [1.0, 0.0]), (9, [1.0, 0.0]), (8, [1.0, 0.0]), (8, [0.0, 1.0])]
    )
    neighbours_df = search(build_index(vectors_df), queries_df, 2)
    assert to_sorted_tuples(neighbours_df) == [
        (8, 1, 1, 19.0),
        (8, 2, 3, 5.0),
        (9, 1, 1, 19.0),
        (9, 2, 2, 2.0),
    ]


def test_applies_partial_top_k_before_shuffle(spark):
    vectors_df = embeddings(spark, [(1, [1.0]), (2, [2.0])])
    post_search_plan, _ = get_physical_plan(
        search(build_index(vectors_df), vectors_df, 1)
    ).split("FlatMapCoGroupsInArrow")
    _, pre_shuffle_plan = post_search_plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_empty_input(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        search(build_index(empty_df), single_row_df, 5).isEmpty()
        and search(build_index(single_row_df), empty_df, 5).isEmpty()
    )


def test_query_has_exact_scores_and_high_recall(spark, large_data):
    rows = read_table(spark, large_data, "embeddings").orderBy("vec_id").collect()
    ids = np.array([row.vec_id for row in rows])
    vectors = np.array([row.embedding for row in rows])
    neighbours_pdf = (
        queries.nearest_neighbours(spark, large_data)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    recalls = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[query_idx], -np.inf, vectors @ vectors[query_idx])
        top_k_pdf = neighbours_pdf[neighbours_pdf.query_id == ids[query_idx]]
        assert (
            top_k_pdf["rank"].tolist() == list(range(1, 21))
            and top_k_pdf.score.is_monotonic_decreasing
        )
        assert top_k_pdf.score.to_numpy() == pytest.approx(
            scores[np.searchsorted(ids, top_k_pdf.vec_id)], abs=1e-12
        )
        recalls.append(np.isin(ids[np.argsort(scores)[-20:]], top_k_pdf.vec_id).mean())
    assert np.mean(recalls) >= 0.95
