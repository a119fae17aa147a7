"""Helpers for preparing operator input and joining findings back to documents.

Findings are keyed by `DOC_KEY`: the document id plus a hash of its text. Rows with a null id, or an id
shared with a different text, therefore still get their own finding, and duplicate rows get the same one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.operators.range_join import broadcast_if_small
from searoom.storage.scratch import materialize

DOC_KEY = ("doc_id", "text_hash")

# Maximum number of document keys to broadcast, at 16 bytes each.
MAX_BROADCAST_KEYS = 1_000_000

# A word is a run of characters other than ASCII whitespace, matching Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only doc_id, text_hash and a non-null text, to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def with_binary_text(texts: DataFrame) -> DataFrame:
    """Cast the text to UTF-8 bytes so Python can split and hash it without decoding."""
    return texts.withColumn("text", F.col("text").cast("binary"))


def join_findings(
    texts: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join keyed texts with findings that have one row per key."""
    findings = findings.withColumnsRenamed(
        {"doc_id": "_doc_id", "text_hash": "_text_hash"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (
        F.col("text_hash") == F.col("_text_hash")
    )
    return texts.join(findings, join_condition, how).drop("_doc_id", "_text_hash")


def drop_flagged_docs(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with no matching finding, keeping all their columns.

    Findings are materialized and counted eagerly to avoid shuffling the corpus when there are only a few.
    """
    flagged_keys = broadcast_if_small(
        materialize(findings.select(*DOC_KEY).distinct(), "findings"),
        MAX_BROADCAST_KEYS,
    )
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("finding.doc_id"))
    same_text = F.xxhash64(text_or_empty("doc.text")) == F.col("finding.text_hash")
    return docs.alias("doc").join(
        flagged_keys.alias("finding"), same_id & same_text, "left_anti"
    )
