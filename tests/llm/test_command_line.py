"""Tests for the corpus jobs CLI."""

from searoom.llm.__main__ import main
from tests.llm.corpus import documents, to_sorted_tuples


def test_job_writes_output(spark, tmp_path):
    documents(spark, [(1, "Hello world")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["token_counts", "--data", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "counts"))) == [
        (1, 11, 2, False, 11)
    ]
