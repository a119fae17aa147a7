"""Tests for benchmark decontamination. The questions and documents are synthetic."""

import re

import pytest

from searoom.llm import decontamination, queries
from searoom.llm.decontamination import decontaminate, find_leaks, flag_contamination
from searoom.llm.templates import with_template
from searoom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market with {} and buys {} apples there. "
    "If {} gives {} half of the {} apples, how many are left when {} gets home?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 12, "Alice", "Bob", 12, "Alice"
)
SHORT_QUESTION = "What is the capital of nowhere?"
NUMERIC_QUESTION = "Sort these: 5 3 8 1 9 2 7 4 6 10 12 11 15 14"

CASES = {
    "verbatim": (QUESTION, [1]),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Chen", "2.5", "km", "Dara", "forty", "Chen", "Dara", "forty", "Chen"
        ),
        [1],
    ),
    "upper case": (QUESTION.upper(), [1]),
    "lower case without punctuation": (re.sub(r"\W+", "\n", QUESTION.lower()), [1]),
    "title case": (QUESTION.title(), [1]),
    "one word changed": (QUESTION.replace("there", "today"), [1]),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Chen", 2, "km", "Dara", 40, "Emil", "Fay", 7, "Gus"),
        [],
    ),
    "ten words only": (" ".join(QUESTION.split()[:10]), []),
    "short item": (SHORT_QUESTION, [2]),
    "two items": (f"{SHORT_QUESTION} {QUESTION}", [1, 2]),
    "same figures": (NUMERIC_QUESTION, [3]),
    "other figures": ("Sort these: " + " ".join(map(str, range(20, 34))), []),
    "too short to tell": ("yes or no", []),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, SHORT_QUESTION),
        (3, NUMERIC_QUESTION),
        (4, "yes or no"),
        (5, None),
        (None, ""),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def cases(spark):
    texts = (
        f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}"
        for n, (text, _) in enumerate(CASES.values(), 1)
    )
    return documents(spark, enumerate(texts))


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    (row,) = with_template(
        documents(spark, [(1, "If Émile pays $1,200.50 for TWO kg, OK?")])
    ).collect()
    assert (
        " ".join(row.template)
        == "if <name> pays <unit> <number> for <number> <unit> ok"
    )


def test_flags_only_copies_and_consistent_variants(cases, benchmark):
    flagged_df = flag_contamination(cases, benchmark)
    results = dict(zip(CASES, flagged_df.orderBy("doc_id").collect()))
    assert {name: row.item_ids for name, row in results.items()} == {
        name: ids for name, (_, ids) in CASES.items()
    }
    assert all(row.contaminated == bool(row.item_ids) for row in results.values())
    assert (
        results["verbatim"].changed_slots,
        results["other values"].changed_slots,
    ) == (0, 9)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(flagged_df)
    )


def test_finds_same_leaks_without_broadcasting_benchmark(
    cases, benchmark, without_broadcasts
):
    leaks_df = find_leaks(cases, benchmark, broadcast_windows=0).select(
        "doc_id", "item_id"
    )
    assert to_sorted_tuples(leaks_df) == to_sorted_tuples(
        (n, item_id)
        for n, (_, item_ids) in enumerate(CASES.values())
        for item_id in item_ids
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_common_phrase_counts_towards_leak_without_join_explosion(
    spark, request, monkeypatch, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    prefix = generate_text(1000, 10)
    instruction = generate_text(1001, 13)
    item_rows = [(n or None, f"{prefix} {generate_text(n, 20)}") for n in range(40)]
    item_rows += [(n, f"{instruction} {generate_text(n, 20)}") for n in range(40, 60)]
    doc_rows = [
        (n, f"{prefix} unrelated {generate_text(n, 20)}") for n in range(100, 200)
    ]
    doc_rows += [
        (1, f"{prefix} {generate_text(7, 3)}"),
        (2, f"{prefix} {generate_text(8, 2)}"),
        (3, instruction),
        (None, item_rows[0][1]),
    ]
    captured_matches = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda df: captured_matches.append(df) or original_alignments(df),
    )
    leaks_df = find_leaks(
        documents(spark, doc_rows),
        spark.createDataFrame(item_rows, "item_id long, text string"),
    )
    expected = [(1, 7, 13), (None, None, 30), *((3, n, 13) for n in range(40, 60))]
    assert to_sorted_tuples(
        leaks_df.select("doc_id", "item_id", "matched_tokens")
    ) == to_sorted_tuples(expected)
    assert captured_matches[0].where("doc_id >= 100").isEmpty()


def test_preserves_edge_case_rows_and_drops_leaks_with_null_or_duplicate_ids(
    spark, benchmark
):
    contaminated_rows = [
        (None, QUESTION),
        (8, QUESTION),
        (20, f"{generate_text(1, 60_000)} {QUESTION}"),
    ]
    clean_df = decontaminate(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows), benchmark
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_dropping_few_leaks_does_not_shuffle_corpus(
    cases, benchmark, without_broadcasts
):
    assert "hashpartitioning" not in get_physical_plan(decontaminate(cases, benchmark))


def test_empty_input(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).isEmpty()
    assert (
        decontaminate(documents(spark, [(1, QUESTION)]), benchmark.limit(0)).count()
        == 1
    )


def test_query_flags_all_verbatim_copies_and_requires_word_overlap(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    items = dict(read_table(spark, small_data, "benchmark").collect())
    flagged = dict(
        queries.benchmark_contamination(spark, small_data)
        .select("doc_id", "item_ids")
        .collect()
    )
    assert flagged.keys() == texts.keys() and any(flagged.values())
    for doc_id, text in texts.items():
        assert {
            item_id for item_id, item_text in items.items() if item_text in text
        } <= set(flagged[doc_id])
        for item_id in flagged[doc_id]:
            assert (
                len(set(items[item_id].lower().split()) & set(text.lower().split()))
                >= 8
            )
