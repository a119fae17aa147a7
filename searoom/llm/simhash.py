"""SimHash near-duplicate detection that finds every match within the Hamming distance threshold.

Fingerprints are deduplicated first, so exact copies add no further cost. The 64 bits are split into blocks,
some of which any two matching fingerprints must share. Each combination of shared blocks is the prefix of one
binary trie, whose subtries Spark distributes across tasks for the self-join in `hamming_trie`. Each task returns
only a spanning forest of its matches, and connected components produce the final groups.
"""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from searoom.llm.batches import Batches, split_batches
from searoom.llm.documents import with_binary_text, select_keyed_texts
from searoom.llm.hamming_trie import label_connected_components
from searoom.llm.skew import lookup, get_shuffle_partitions
from searoom.operators.components import connected_components
from searoom.operators.ranking import with_rank
from searoom.storage.scratch import materialize

# Approximate maximum number of fingerprints that one task joins at a time.
MAX_TRIE_LEAVES = 100_000

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
_BATCH_BYTES = 8 << 20
# Require more shared blocks, up to a limit, when the mean number of leaves per subtrie would exceed this.
_MEAN_SUBTRIE_SIZE = 512
_MAX_SHARED_BLOCKS = 4


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its shingles' XXH64 hashes, including duplicates.

    ASCII letters are lowercased. A text with too few words forms one shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's doc_id and fingerprint, the `simhash` of its text as a signed long."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BATCH_BYTES):
            hashes = [
                simhash(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(hashes, pa.int64())}
            )

    return (
        with_binary_text(select_keyed_texts(docs))
        .drop("text_hash")
        .mapInArrow(hash_batches, "doc_id long, fingerprint long")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest id in the connected component) for each row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Texts are never truncated.
    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are preserved,
    and fingerprints with the same minimum id are treated as linked. A row with a null id creates no links,
    and gets a component only if a row with a non-null id has the same fingerprint. Other columns are ignored,
    and empty input produces empty output.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )


def group_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int, trie_leaves: int = MAX_TRIE_LEAVES
) -> DataFrame:
    """Add component_id to materialized (doc_id, fingerprint) rows. `trie_leaves` affects only the query plan."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    distinct = (
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = materialize(
        _find_spanning_links(distinct, max_distance, trie_leaves).distinct(), "links"
    )
    components = distinct.join(
        connected_components(edges, "node", "root"), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return lookup(doc_fingerprints, components, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Ties on id are broken by the smallest text. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    deduplicated = (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    return deduplicated.select("doc.*").union(docs.filter(F.col("doc_id").isNull()))


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` agree on at least one.

    The masks get wider as the number of fingerprints grows.
    """
    n_shared = 1
    while (
        n_fingerprints
        > _MEAN_SUBTRIE_SIZE << (64 * n_shared // (n_shared + max_distance))
        and n_shared < _MAX_SHARED_BLOCKS
    ):
        n_shared += 1
    n_blocks = n_shared + max_distance
    blocks = [
        (1 << 64 * (n + 1) // n_blocks) - (1 << 64 * n // n_blocks)
        for n in range(n_blocks)
    ]
    return [sum(combination) for combination in combinations(blocks, n_shared)]


def _find_spanning_links(
    distinct: DataFrame, max_distance: int, trie_leaves: int
) -> DataFrame:
    """Return (node, root) edges with the same connected components as all pairs within `max_distance`."""
    n_fingerprints = distinct.count()
    masks = build_block_masks(n_fingerprints, max_distance)
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    prefixes = F.array(
        *(F.col("fingerprint").bitwiseAND(mask) for mask in signed_masks)
    )
    leaves = distinct.select(
        "fingerprint", "node", F.posexplode(prefixes).alias("trie", "top")
    )
    unit_id = F.pmod(
        F.xxhash64("top"),
        max(
            get_shuffle_partitions(distinct.sparkSession),
            math.ceil(n_fingerprints / trie_leaves),
        ),
    )

    large_subtries = (
        leaves.groupBy("trie", "top")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > trie_leaves)
    )
    if n_fingerprints <= trie_leaves or large_subtries.isEmpty():
        work_units = leaves.withColumn("unit", unit_id)
    else:
        leaves = lookup(leaves, large_subtries, ["trie", "top"], "node")
        split_units = _split_large_subtries(
            leaves.filter(F.col("crowd").isNotNull()), max_distance, trie_leaves
        )
        work_units = (
            leaves.filter(F.col("crowd").isNull())
            .withColumn("unit", unit_id)
            .select(split_units.columns)
            .union(split_units)
        )

    def build_spanning_forest(key: tuple, group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        labels = label_connected_components(
            group["fingerprint"].to_numpy().view(np.uint64),
            masks[key[0].as_py()],
            max_distance,
        )
        roots = np.full(len(nodes), nodes.max())
        np.minimum.at(roots, labels, nodes)
        is_non_root = roots[labels] != nodes
        return pa.table(
            {"node": nodes[is_non_root], "root": roots[labels][is_non_root]}
        )

    return (
        work_units.drop("top")
        .groupBy("trie", "unit")
        .applyInArrow(build_spanning_forest, "node long, root long")
    )


def _split_large_subtries(
    leaves: DataFrame, max_distance: int, trie_leaves: int
) -> DataFrame:
    """Split subtries that are too large for one task into work units with negative ids.

    This performs the first step of the traversal: each subtrie is split into runs of adjacent leaves, and each
    pair of runs forms a unit unless their common prefixes already differ in more than `max_distance` bits.
    """
    ranked = with_rank(leaves, ["trie", "top", "fingerprint"], "rank")
    ranked = ranked.withColumn(
        "run", F.floor(F.col("rank") / math.ceil(trie_leaves / 2))
    )
    min_fingerprint = F.min("fingerprint")
    max_fingerprint = F.max("fingerprint")
    runs = ranked.groupBy("trie", "top", "run").agg(
        min_fingerprint.alias("prefix"),
        F.length(F.bin(min_fingerprint.bitwiseXOR(max_fingerprint))).alias("free"),
    )
    suffix_bits = F.greatest("one.free", "other.free")
    prefix_diff = F.call_function(
        "shiftrightunsigned",
        F.col("one.prefix").bitwiseXOR(F.col("other.prefix")),
        suffix_bits,
    )
    unit_assignments = (
        runs.alias("one")
        .join(runs.alias("other"), ["trie", "top"])
        .filter(
            (F.col("one.run") < F.col("other.run"))
            & ((suffix_bits == 64) | (F.bit_count(prefix_diff) <= max_distance))
        )
        .select(
            "trie",
            "top",
            (-F.shiftleft("other.run", 32) - F.col("one.run")).alias("unit"),
            F.explode(F.array("one.run", "other.run")).alias("run"),
        )
    )
    return ranked.join(unit_assignments, ["trie", "top", "run"]).select(
        "fingerprint", "node", "trie", "unit"
    )
