"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searoom.llm.segments import read_tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    text_hash _doc_id _salt words window size start host page lines shelves n_dropped margin grade toxic terms
    fingerprint component_id doc place rank length piece score spans record_id payload vector shard
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 6))) for _ in range(n_words)
    )


# Null and empty texts, null and duplicate IDs, duplicate rows, whitespace variants, and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "Word"),
    (5, "ÄRGER über\u00a0Zeichen\x1c 漢字 😀 it's <|endoftext|>\x00 end \n\n x"),
    (6, generate_text(6, 70)),
    (6, generate_text(6, 70)),
    (7, generate_text(6, 70)),
    (8, generate_text(8, 60)),
    (8, generate_text(9, 60)),
    (None, generate_text(10, 60)),
    (-9, generate_text(11, 60_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of doc_id and text, plus the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the tokenizers library."""
    return Tokenizer.from_str(read_tokenizer(name))
