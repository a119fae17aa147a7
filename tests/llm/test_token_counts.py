"""Tests for prefix token counts, checked by encoding every prefix with the tokenizers library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm import queries
from searoom.llm.prefix_bpe import PrefixCounter
from searoom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from searoom.llm.segments import read_tokenizer
from searoom.llm.token_counts import (
    count_tokens,
    count_prefix_tokens,
    truncate_to_tokens,
)
from searoom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    load_reference_tokenizer,
    to_sorted_tuples,
)

# Fragments whose combinations tokenize differently when truncated.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.<|>0aelrsvé漢😀",
    "  ",
    "'re",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = load_reference_tokenizer(COUNTING_TOKENIZER)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(read_tokenizer(COUNTING_TOKENIZER))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map("".join)
)
def test_prefix_counts_match_reference_for_arbitrary_text(counter, count, text):
    assert counter.counts(text) == [count(text[:end]) for end in range(len(text) + 1)]


@pytest.mark.parametrize(
    "text",
    ["a" * 300, "=" * 300, "\n" * 99 + "x", "1234567890" * 9, "internationalisations"],
)
def test_prefix_counts_match_reference_for_long_pretoken(counter, count, text):
    assert counter.counts(text) == [count(text[:end]) for end in range(len(text) + 1)]


def test_prefix_counts_assembled_from_segments_match_reference(spark, count):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=25)) for seed in range(400)
    ] + [""]
    prefix_counts_df = count_prefix_tokens(
        documents(spark, enumerate(texts)), COUNTING_TOKENIZER
    )
    expected = {
        n: [count(text[:end]) for end in range(len(text) + 1)]
        for n, text in enumerate(texts)
    }
    assert dict(prefix_counts_df.collect()) == expected


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(spark, count):
    text = "The responsibility of everyone"
    assert count("The responsibili") > count("The responsibility") == 2
    docs_df = documents(spark, [(1, text), (2, None), (3, "Hi")])
    assert to_sorted_tuples(truncate_to_tokens(docs_df, COUNTING_TOKENIZER, 2)) == [
        (1, "The responsibility"),
        (2, ""),
        (3, "Hi"),
    ]


def test_edge_case_rows(spark, count):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS), COUNTING_TOKENIZER, [0, 10**6]
    )
    expected = [
        (n, len((text or "").encode()), count(text), [0, len(text or "")])
        for n, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)


def test_empty_input_and_all_null_texts(spark):
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER).isEmpty()
    assert to_sorted_tuples(
        count_tokens(documents(spark, [(1, None)]), COUNTING_TOKENIZER)
    ) == [(1, 0, 0, [])]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), PACKING_TOKENIZER)


def test_query_matches_reference_tokenizer(spark, small_data, count):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    rows = queries.token_counts(spark, small_data).collect()
    assert len(rows) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, fit_chars in rows:
        assert (n_bytes, n_tokens, over_limit) == (
            len(texts[doc_id].encode()),
            count(texts[doc_id]),
            n_tokens > 1024,
        )
        assert (
            count(texts[doc_id][:fit_chars]) <= 1024
            if over_limit
            else fit_chars == len(texts[doc_id])
        )
