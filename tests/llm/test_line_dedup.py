"""Tests for per-host boilerplate removal. The pages are synthetic."""

import re

import pyarrow as pa

from searoom.llm import plain_sql, queries
from searoom.llm.line_dedup import drop_boilerplate_lines, extract_host
from tests.comparing import assert_same_rows, connect
from tests.llm.corpus import (
    get_physical_plan,
    to_sorted_tuples,
    with_conflicting_columns,
)


def run_line_dedup(spark, rows, **kwargs):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, text string")
    )
    return drop_boilerplate_lines(pages_df, extract_host("url"), "page_id", **kwargs)


def test_line_frequency_threshold_applies_per_host(spark, without_broadcasts):
    small_host_rows = [
        (n, f"https://WWW.small.test:80/{n}", f" Menu\r\nown {n}\n\nMenu")
        for n in range(4)
    ]
    large_host_rows = [
        (n, f"http://large.test/{n}", f"Menu\nown {n}" if n < 15 else "own")
        for n in range(10, 20)
    ]
    result_df = run_line_dedup(spark, small_host_rows + large_host_rows, max_ratio=0.5)
    expected = [(n, f"own {n}\n", 2) for n in range(4)] + [
        (n, text, 0) for n, _, text in large_host_rows
    ]
    assert to_sorted_tuples(
        result_df.select("page_id", "text", "n_dropped")
    ) == to_sorted_tuples(expected)
    assert "_salt" in get_physical_plan(result_df) and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result_df)
    )


def test_counts_lines_once_per_page_and_skips_small_hosts(spark):
    rows = [(1, "http://a.test", "la\nla\nla\nla"), (2, "http://a.test", "la")]
    assert (
        to_sorted_tuples(run_line_dedup(spark, rows).select("page_id", "url", "text"))
        == rows
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (1, "http://a.test", None),
        (2, "http://a.test", ""),
        (None, "http://a.test", f"{long_text}\nown"),
    ]
    rows += (
        [(3, "http://a.test", long_text)] * 2
        + [(4, None, "0")] * 3
        + [(5, "no url", "0")]
    )
    result_df = run_line_dedup(spark, rows)
    expected = [(1, None, 0, 0), (2, "", 1, 0), (None, "own", 30_001, 30_000)]
    expected += [(3, "", 30_000, 30_000)] * 2 + [(4, "0", 1, 0)] * 3 + [(5, "0", 1, 0)]
    assert to_sorted_tuples(
        result_df.select("page_id", "text", "n_lines", "n_dropped")
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(result_df.select("host", "page", "lines").distinct()) == [
        ("my host", "my page", "my lines")
    ]


def test_empty_input(spark):
    assert run_line_dedup(spark, []).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    with connect(small_data) as conn:
        expected = pa.table(conn.sql(plain_sql.BOILERPLATE_REMOVAL))
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.boilerplate_removal(spark, small_data), expected)
