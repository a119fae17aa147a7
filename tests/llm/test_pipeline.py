"""Tests for the corpus pipeline and its stages. The documents, labels and benchmark item are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from searoom.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(999, 30)
TOXIC = set(range(100, 160, 6))
NEAR_COPY = 200
LEAKING = 201


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {
        n: f"Home | About\n{generate_text(n, 40)}" + " you scoundrel" * (n in TOXIC)
        for n in range(100, 160)
    }
    texts |= {
        NEAR_COPY: generate_text(101, 40).upper(),
        LEAKING: f"{generate_text(201, 40)} {BENCHMARK_ITEM}",
    }
    rows = [(n, text, "en", "site", len(text)) for n, text in texts.items()]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(
                rows + [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
            )
        ),
        "labels": spark.createDataFrame(
            [(n, int(n in TOXIC)) for n in range(100, 150)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    directory = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_each_stage_removes_only_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids = {row.doc_id for row in docs_df.collect()}
    removed = {}
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results[name] = {row.doc_id: row for row in docs_df.collect()}
        removed[name], ids = ids - results[name].keys(), set(results[name])
    assert removed == {
        "toxicity": TOXIC,
        "line_dedup": set(),
        "simhash_near_dedup": {2, 3, 7, NEAR_COPY},
        "benchmark_decontamination": {LEAKING},
        "best_fit_packing": set(),
    }
    cleaned = results["benchmark_decontamination"][101]
    assert (cleaned.text, cleaned.n_chars, cleaned.n_dropped) == (
        generate_text(101, 40),
        len(generate_text(101, 40)),
        "my n_dropped",
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == ids


def test_rerun_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def filter_docs(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id BETWEEN 100 AND 109")

    def fail(spark, docs_df, sf_dir):
        return docs_df.filter(
            F.assert_true(F.col("doc_id") != 105, "out of order").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_docs), ("second", fail)]
    )
    with pytest.raises(Exception, match="out of order"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert (tmp_path / "first").exists() and not (tmp_path / "second").exists()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail), ("second", filter_docs)]
    )
    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "second")).count() == 10
    with pytest.raises(ValueError, match="another data set"):
        corpus_pipeline.run(spark, str(tmp_path / "elsewhere"), str(tmp_path))


def test_pipeline_handles_empty_input(spark, data_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, data_dir, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, spark.createDataFrame([], SCHEMA), data_dir
    ).isEmpty()
