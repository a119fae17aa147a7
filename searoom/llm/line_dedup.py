"""Remove site boilerplate: lines that appear on a large fraction of a host's pages.

Lines are hashed and pre-aggregated before the shuffle. Regardless of page count, a host's number of
boilerplate lines is bounded by its mean lines per page divided by the ratio, so they fit in one row
per host. The implementation uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.columns import ColumnOrName, as_column, holds
from searoom.llm.skew import lookup

# Array and map lookups in Spark are linear scans, so each host's hashes are split into this many buckets.
_HASH_BUCKETS = 256


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading www, or null if there is no host."""
    host = F.regexp_extract(
        F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)", 1
    )
    return F.nullif(host, F.lit(""))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: ColumnOrName,
    page_id: str,
    max_ratio: float = 0.05,
    min_pages: int = 3,
) -> DataFrame:
    """Remove boilerplate lines from each row's text, and add or replace n_lines and n_dropped.

    A line is dropped if it appears on more than `max_ratio` of its host's pages and on at least
    `min_pages`, which protects small hosts. Text is split on line feeds and lines are trimmed for comparison.
    Blank lines are kept, and the order and spacing of kept lines are preserved, for texts of any length.

    Every row counts as a page, including duplicates and rows without text; `page_id` is only used to
    mitigate skew. An all-boilerplate page is kept with empty text. Null text stays null and has zero
    lines, while empty text has one. Rows without a host keep their text. Other columns pass through, and
    empty input yields empty output.
    """
    host_pages = pages.select(
        as_column(host).alias("host"), F.struct("*").alias("page")
    )
    joined = lookup(
        host_pages,
        _find_boilerplate_hashes(host_pages, max_ratio, min_pages),
        ["host"],
        F.col("page")[page_id],
    )

    def is_content(line: Column) -> Column:
        bucket = F.try_element_at("shelves", F.pmod(_line_hash(line), _HASH_BUCKETS))
        return ~holds(F.array_contains(bucket, _line_hash(line)))

    n_lines, n_kept = (
        F.coalesce(F.array_size(col_name), F.lit(0)).cast("long")
        for col_name in ("lines", "kept")
    )
    cleaned_page = (
        F.col("page")
        .withField("text", F.array_join("kept", "\n"))
        .withField("n_lines", n_lines)
        .withField("n_dropped", n_lines - n_kept)
    )
    return (
        joined.withColumn("lines", F.split("page.text", "\n"))
        .withColumn("kept", F.filter("lines", is_content))
        .select(F.inline(F.array(cleaned_page)))
    )


def _find_boilerplate_hashes(
    host_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per host with boilerplate, where `shelves` maps each bucket to its line hashes."""
    host_pages = host_pages.filter(F.col("host").isNotNull())
    line_hashes = F.array_distinct(F.transform(F.split("page.text", "\n"), _line_hash))
    repeated_lines = (
        host_pages.select("host", F.explode(line_hashes).alias("line"))
        .filter(F.col("line") != _line_hash(F.lit("")))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    page_counts = host_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        lookup(repeated_lines, page_counts, ["host"], "line", "inner")
        .filter(F.col("pages") / F.col("host_pages") > max_ratio)
        .groupBy("host", F.pmod("line", _HASH_BUCKETS).alias("shelf"))
        .agg(F.collect_list("line").alias("lines"))
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shelf", "lines"))).alias(
                "shelves"
            )
        )
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))
