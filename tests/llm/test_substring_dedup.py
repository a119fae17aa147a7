"""Tests for repeated passage removal, checked against brute force and reference SQL."""

import random

import pyarrow as pa
import pytest

from searoom.llm import plain_sql, queries
from searoom.llm.substring_dedup import drop_repeated_passages
from searoom.session import overridden
from tests.comparing import assert_same_rows, connect
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, to_sorted_tuples


def brute_force_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        )
        removed = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        yield doc_id, len(words), len(removed), b" ".join(
            w for n, w in enumerate(words) if n not in removed
        ).decode()


def test_removes_duplicate_passages_of_50_words_but_not_49(spark):
    passage = generate_text(0, 50)
    rows = [
        (5, passage),
        (7, f"a b\n{passage}\tc {passage}"),
        (8, passage.partition(" ")[2]),
        (9, passage.upper()),
    ]
    result = {
        row.doc_id: row
        for row in drop_repeated_passages(documents(spark, rows)).collect()
    }
    assert {doc_id: row.n_removed for doc_id, row in result.items()} == {
        5: 0,
        7: 100,
        8: 0,
        9: 0,
    }
    assert (result[7].text, result[7].spans) == ("a b c", [(2, 52), (53, 103)])


@pytest.mark.parametrize(
    ("window", "lane_words"), [(1, 8192), (3, 5), (12, 8192), (12, 5)]
)
def test_repetitive_texts_match_brute_force_regardless_of_partitioning(
    spark, without_broadcasts, window, lane_words
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 90))))
        for n in rng.sample(range(500), 80)
    ]
    rows += [(600, "a " * 3000), (601, "a " * 2500)]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = to_sorted_tuples(
            drop_repeated_passages(documents(spark, rows), window, lane_words).drop(
                "spans"
            )
        )
    assert result == to_sorted_tuples(brute_force_dedup(rows, window))


def test_keeps_frequent_passage_only_in_first_document(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text(0, 120)} {generate_text(n + 5000, 20)}",
        )
        for n in range(1, 1500)
    ]
    removed_counts = dict(
        drop_repeated_passages(documents(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert removed_counts == {
        doc_id: n_removed for doc_id, _, n_removed, _ in brute_force_dedup(rows, 50)
    }


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(6, 70)),
        (30, generate_text(10, 60)),
        (31, generate_text(11, 60_000)[-2000:]),
    ]
    assert to_sorted_tuples(
        drop_repeated_passages(documents(spark, rows)).drop("spans")
    ) == to_sorted_tuples(brute_force_dedup(rows, 50))


def test_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    with connect(small_data) as conn:
        expected = pa.table(conn.sql(plain_sql.REPEATED_PASSAGE_REMOVAL))
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.repeated_passage_removal(spark, small_data), expected)
