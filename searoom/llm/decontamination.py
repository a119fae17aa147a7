"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Items and documents are converted to templates and joined on the hashes of their token windows. Windows
that match at the same shift form an alignment, which maps each item slot to the document's value. A true
re-parameterisation is consistent: each value has a single replacement throughout, and distinct names
stay distinct. The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.llm.documents import (
    DOC_KEY,
    join_findings,
    select_keyed_texts,
    text_or_empty,
    drop_flagged_docs,
)
from searoom.llm.skew import lookup
from searoom.llm.templates import NAME, is_slot, window_match_hash, with_template
from searoom.operators.once import with_columns_no_pushdown
from searoom.storage.scratch import fits_broadcast, materialize

# Maximum number of window hashes to broadcast. Above this, all corpus windows are shuffled.
MAX_BROADCAST_WINDOWS = 10_000_000
# A window shared by more items than this is a common phrase. Affects only the query plan, not the result.
COMMON_PHRASE_THRESHOLD = 16

_SALT_BUCKETS = 8
_ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item."""

    # Tokens per window. A shorter item is matched as a whole.
    window: int = 8
    # Consistent alignments must cover this many of the item's tokens, or all of a shorter item.
    min_tokens: int = 13
    # Items with fewer tokens than this are ignored because they would match by chance.
    shortest_item: int = 5
    # Minimum fraction of an alignment's slots that must be consistent with the others.
    min_consistency: float = 0.8

    def needed(self, item_tokens: str) -> Column:
        """Return the number of matched tokens required to flag an item of this length as leaked."""
        return F.least(item_tokens, F.lit(self.min_tokens))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per document (doc_id, text) and benchmark item (item_id, text) it contains.

    Output columns are the document key, item_id, item_tokens, matched_tokens and changed_slots. Matching
    ignores case, punctuation and whitespace. Null and empty texts match nothing, texts are never
    truncated, null ids are treated as regular ids, duplicate rows count once, and other columns are
    ignored. The result is empty if either input is empty.
    """
    item_windows = materialize(_build_item_windows(benchmark, config), "benchmark")
    counts_by_size = dict(item_windows.groupBy("size").count().collect())
    sizes = F.explode(F.lit(sorted(counts_by_size) or [config.window]))
    windows = _windows(
        with_template(select_keyed_texts(docs)).withColumn("size", sizes)
    )
    if sum(counts_by_size.values()) <= broadcast_windows:
        # Filter on the cheap hash first so the expensive one is computed for very few windows.
        for hash_col in ("template_hash", "window"):
            windows = windows.join(
                F.broadcast(item_windows.select(hash_col)), hash_col, "left_semi"
            )
    windows = windows.select(
        *DOC_KEY, "window", "size", "start", F.col("words").alias("found")
    )
    changed_position = F.when(F.col("given") != F.col("found"), F.col("place"))
    return (
        _alignments(_match_windows(windows, item_windows, config))
        .filter(_slot_consistency(F.col("tokens")) >= config.min_consistency)
        .select(*DOC_KEY, *_ITEM_COLUMNS, F.inline("tokens"))
        .groupBy(*DOC_KEY, *_ITEM_COLUMNS)
        .agg(
            F.size(F.collect_set("place")).alias("matched_tokens"),
            F.size(F.collect_set(changed_position)).alias("changed_slots"),
        )
        .filter(F.col("matched_tokens") >= config.needed("item_tokens"))
        .drop("item_hash")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, sorted item_ids, matched_tokens and changed_slots for each input row.

    Both counts are summed over the matched items. Edge cases are handled as in `find_leaks`.
    """
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sum("matched_tokens").alias("matched_tokens"),
            F.sum("changed_slots").alias("changed_slots"),
        )
    )
    return join_findings(select_keyed_texts(docs), leaks).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("changed_slots", F.lit(0)).alias("changed_slots"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, returning the rest unchanged with all their columns."""
    return drop_flagged_docs(docs, find_leaks(docs, benchmark, config))


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows, with its words (`given`) and their template tokens (`kind`).

    In a copy with different casing, either no tokens or nearly all of them look like names. Lowercase and
    title-case variants of each item are therefore added, so the corpus only needs to be templated once.
    """
    text = text_or_empty()
    casings = F.explode(F.array(text, F.lower(text), F.initcap(text)))
    variants = with_template(
        benchmark.select(
            "item_id", F.xxhash64(text).alias("item_hash"), casings.alias("text")
        )
    )
    variants = with_columns_no_pushdown(variants, {"item_tokens": F.size("words")})
    matchable = variants.filter(F.col("item_tokens") >= config.shortest_item)
    return (
        _windows(
            matchable.withColumn("size", F.least("item_tokens", F.lit(config.window)))
        )
        .withColumnsRenamed(
            {"start": "item_start", "words": "given", "template": "kind"}
        )
        .distinct()
    )


def _windows(templates: DataFrame) -> DataFrame:
    """Explode each row into sliding windows of `size` tokens, with start, words, template and two hashes."""
    size, num_tokens = F.col("size"), F.size("words")
    return (
        templates.withColumn(
            "start",
            F.explode(
                F.when(num_tokens >= size, F.sequence(F.lit(0), num_tokens - size))
            ),
        )
        .withColumns(
            {
                name: F.slice(name, F.col("start") + 1, size)
                for name in ("words", "template")
            }
        )
        .withColumns(
            {
                "template_hash": F.xxhash64("template"),
                "window": window_match_hash("template", "words"),
            }
        )
    )


def _match_windows(
    windows: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each document window to the matching windows of its document's candidate items.

    A common phrase would cross join all documents and items that contain it. If such phrases cannot
    constitute a leak on their own, they are joined only to documents that also match the item elsewhere.
    """
    items = item_windows.withColumn("item", F.struct(*_ITEM_COLUMNS))
    common_phrases = _find_common_phrases(items, config)
    if common_phrases.isEmpty():
        return _salted_join_windows(windows, item_windows)
    windows = materialize(windows, "windows").withColumn("doc", F.struct(*DOC_KEY))
    selective_windows = items.join(
        common_phrases.select(F.inline("phrases")), ["item", "window"], "left_anti"
    )
    matches = _salted_join_windows(windows, materialize(selective_windows, "benchmark"))
    candidates = lookup(
        matches.select("doc", "item").distinct(),
        common_phrases,
        ["item"],
        "doc",
        "inner",
    )
    return matches.unionByName(
        windows.join(
            candidates.select("doc", F.inline("phrases")), ["doc", "window", "size"]
        )
    )


def _find_common_phrases(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Collect each item's widely shared windows as `phrases`, if together they cover too few tokens for a leak."""
    shared = (
        items.groupBy("window")
        .agg(F.count_distinct("item").alias("items"))
        .filter(F.col("items") > COMMON_PHRASE_THRESHOLD)
    )
    positions = F.transform(
        "phrases",
        lambda x: F.sequence(x["item_start"], x["item_start"] + x["size"] - 1),
    )
    return (
        items.join(shared, "window", "left_semi")
        .groupBy("item")
        .agg(F.collect_list(F.struct(*items.columns)).alias("phrases"))
        .filter(
            F.size(F.array_distinct(F.flatten(positions)))
            < config.needed("item.item_tokens")
        )
    )


def _salted_join_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows. Broadcast if possible, else salt to reduce skew from widely quoted items."""
    if fits_broadcast(item_windows):
        return windows.join(F.broadcast(item_windows), ["window", "size"])
    replicated = item_windows.withColumn(
        "salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))
    )
    salted = windows.withColumn("salt", F.pmod(F.hash(*DOC_KEY), _SALT_BUCKETS))
    return salted.join(replicated, ["window", "size", "salt"]).drop("salt")


def _alignments(matches: DataFrame) -> DataFrame:
    """Collect the aligned `tokens` per document, item and shift. The item's length bounds the array size."""
    pairs = matches.select(
        *DOC_KEY,
        *_ITEM_COLUMNS,
        "item_start",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.posexplode(F.arrays_zip("kind", "given", "found")).alias("offset", "pair"),
    )
    position = (F.col("item_start") + F.col("offset")).alias("place")
    token = F.struct(position, "pair.kind", "pair.given", "pair.found")
    return pairs.groupBy(*DOC_KEY, *_ITEM_COLUMNS, "shift").agg(
        F.collect_set(token).alias("tokens")
    )


def _slot_consistency(tokens: Column) -> Column:
    """Return 1 minus the fraction of slots that give a value an extra replacement or map two names to one."""

    def count_conflicts(slots: Column, field: str) -> Column:
        bindings = F.transform(
            slots, lambda slot: F.concat_ws(" ", slot["given"], slot["found"])
        )
        return F.size(F.array_distinct(bindings)) - F.size(
            F.array_distinct(slots[field])
        )

    slots = F.filter(tokens, lambda token: is_slot(token["kind"]))
    names = F.filter(tokens, lambda token: token["kind"] == NAME)
    return 1 - (
        count_conflicts(slots, "given") + count_conflicts(names, "found")
    ) / F.greatest(F.size(slots), F.lit(1))
