"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicates and clusters spread evenly.
Queries are grouped into blocks of bounded size and run against every shard. Each task searches many shards
for one block and sends only its top k per query to the final ranking.

Vectors that are null, empty or zero, or have a null or non-finite component, are excluded, as are those
with a null id. Only vectors of the same dimension are compared. Duplicate rows count once, and an id with
multiple vectors gets its highest score. Other columns are ignored.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from searoom.llm.batches import sizes_to_offsets, concat_ranges
from searoom.llm.pruned_graph import NO_NODE, build_graph, search_graph
from searoom.operators.ranking import top_n_per_group
from searoom.storage.scratch import materialize

# Each query searches every shard, so shards are as large as the default beam width can search accurately.
SHARD_ROWS = 20_000
QUERIES_PER_BLOCK = 20_000

_RESULT_COLUMNS = ["query_id", "vec_id", "score"]

# Takes a shard's vectors and adjacency lists and a block of queries, and returns candidate nodes per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A materialized node table (dimension, shard, node, vec_ids, vector, links) and its shard count."""

    nodes: DataFrame
    n_shards: int


def build_index(
    embeddings: DataFrame,
    max_degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
    shard_rows: int = SHARD_ROWS,
) -> GraphIndex:
    """Index all valid (vec_id, embedding) rows. Identical vectors within a shard share one node."""
    vectors = _filter_valid_embeddings(embeddings)
    n_shards = max(1, math.ceil(embeddings.count() / shard_rows))

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[permutation]
        node_ids = np.argsort(permutation)[inverse]
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "dimension": rows["dimension"][: len(unique_vectors)],
                "shard": rows["shard"][: len(unique_vectors)],
                "node": np.arange(len(unique_vectors), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(node_ids)), vec_ids
                ),
                "vector": _lists(unique_vectors),
                "links": _lists(
                    build_graph(unique_vectors, max_degree, beam_width, alpha)
                ),
            }
        )

    nodes = _group_by_key_range(
        vectors.withColumn("shard", _hash_partition_id("vec_id", n_shards)),
        "shard",
        n_shards,
    ).applyInArrow(
        build_shard,
        "dimension int, shard int, node int, vec_ids array<long>, vector array<double>, links array<int>",
    )
    return GraphIndex(
        materialize(nodes.withColumn("vec_ids", F.array_distinct("vec_ids")), "graph"),
        n_shards,
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query (vec_id, embedding).

    Returns query_id, rank, vec_id and score. score is the exact inner product in double precision, and ties
    are broken by the smaller id. A query's own id is excluded. A query with fewer than k candidates returns
    all of them, and one with no candidates returns no rows.
    """

    def generate_candidates(
        vectors: np.ndarray, links: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return search_graph(vectors, links, query_vectors, max(beam_width, k + 1))

    return _search_shards(index, queries, k, generate_candidates, block_queries)


def exact_search(index: GraphIndex, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force version of `search` over all vectors, as ground truth for `compute_recall`."""

    def generate_candidates(
        vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(vectors)), (len(query_vectors), len(vectors))
        )

    return _search_shards(index, queries, k, generate_candidates, QUERIES_PER_BLOCK)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in `results`, or 1 if `ground_truth` is empty."""
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    recall = F.avg(F.coalesce("hit", F.lit(0)))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.coalesce(recall, F.lit(1.0)))
        .first()[0]
    )


def _search_shards(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    generate_candidates: CandidateGenerator,
    block_queries: int,
) -> DataFrame:
    n_blocks = max(1, math.ceil(queries.count() / block_queries))
    # Each node needs at most k + 1 ids: the top k, plus one in case the query's own id is among them.
    nodes = index.nodes.withColumns(
        {
            "vec_ids": F.slice("vec_ids", 1, k + 1),
            "block": _explode_partition_ids(n_blocks),
        }
    )
    shard_queries = _filter_valid_embeddings(queries).withColumns(
        {
            "block": _hash_partition_id("vec_id", n_blocks),
            "shard": _explode_partition_ids(index.n_shards),
        }
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = [np.empty(0, np.int64)]
        neighbour_ids = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        if len(shard) and len(block):
            shard = shard.sort_by("node")
            vectors = _to_matrix(shard["vector"])
            query_vectors = _to_matrix(block["vector"])
            ids_by_node = shard["vec_ids"].combine_chunks()
            candidates_by_query = generate_candidates(
                vectors, _to_matrix(shard["links"]), query_vectors
            )
            for query_id, query_vector, candidates in zip(
                block["vec_id"].to_numpy(), query_vectors, candidates_by_query
            ):
                vec_ids, inner_products = _score_candidates(
                    vectors,
                    ids_by_node,
                    candidates[candidates != NO_NODE],
                    query_vector,
                )
                top_indices = _top_k_indices(vec_ids, inner_products, query_id, k)
                query_ids.append(np.full(len(top_indices), query_id))
                neighbour_ids.append(vec_ids[top_indices])
                scores.append(inner_products[top_indices])
        # Shards and blocks are partitioned by id, so all scores for a pair of ids are computed in the same call.
        pairs = pa.table(
            [np.concatenate(chunks) for chunks in (query_ids, neighbour_ids, scores)],
            _RESULT_COLUMNS,
        )
        return (
            pairs.group_by(_RESULT_COLUMNS[:2], use_threads=False)
            .aggregate([("score", "max")])
            .rename_columns(_RESULT_COLUMNS)
        )

    n_groups = index.n_shards * n_blocks
    group_id = F.col("block").cast("long") * index.n_shards + F.col("shard")
    shards, blocks = (
        _group_by_key_range(df.withColumn("visit", group_id), "visit", n_groups)
        for df in (nodes, shard_queries)
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _score_candidates(
    vectors: np.ndarray,
    ids_by_node: pa.ListArray,
    nodes: np.ndarray,
    query_vector: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes' vector ids and inner products, summed sequentially so identical vectors score the same."""
    offsets = ids_by_node.offsets.to_numpy()
    sizes = offsets[nodes + 1] - offsets[nodes]
    inner_products = np.cumsum(vectors[nodes] * query_vector, axis=1)[:, -1]
    return ids_by_node.values.to_numpy()[
        concat_ranges(offsets[nodes], sizes)
    ], np.repeat(inner_products, sizes)


def _top_k_indices(
    vec_ids: np.ndarray, scores: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    """Return the index of the highest score for each of the top k distinct ids, excluding `query_id`."""
    order = np.lexsort([vec_ids, -scores])
    order = order[vec_ids[order] != query_id]
    _, first_indices = np.unique(vec_ids[order], return_index=True)
    return order[np.sort(first_indices)[:k]]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )


def _group_by_key_range(df: DataFrame, key_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based key. Groups are small but compute-heavy, so each task gets an equal key range."""
    n_partitions = min(n_groups, 64 * df.sparkSession.sparkContext.defaultParallelism)
    partition_id = F.call_function(
        "div", F.col(key_col).cast("long") * n_partitions, F.lit(n_groups)
    )
    partitioned = df.withColumn("task", partition_id.cast("int")).repartitionById(
        n_partitions, "task"
    )
    return partitioned.groupBy("task", "dimension", key_col)


def _hash_partition_id(key_col: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key_col), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
