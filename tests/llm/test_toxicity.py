"""Tests for ordinal toxicity classification. The texts, toxic words and grades are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from searoom.llm.ordinal import Presence, fit_ordinal
from searoom.llm.queries import train_severity_model
from searoom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_severity,
    train_severity,
)
from searoom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    to_sorted_tuples,
)

TOXIC_WORDS = {0: "", 1: "drat", 2: "blockhead", 5: "scoundrel"}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, severity int")


@pytest.fixture(scope="module")
def examples(spark):
    grades = list(enumerate(list(TOXIC_WORDS) * 40))
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20)} {TOXIC_WORDS[grade]}")
            for doc_id, grade in grades
        ],
    )
    return docs_df, labels(spark, [*grades, (0, None), (None, 5), (999, 7), (3, 0)])


@pytest.fixture(scope="module")
def model(examples):
    return train_severity(*examples, "severity")


def test_fit_ordinal_recovers_known_cumulative_link_model():
    rng = np.random.default_rng(1)
    weights = np.array([0.0, 1.0, 2.0, 3.0])
    features = rng.random((20_000, 4)) < 0.5
    latent = features @ weights + rng.logistic(size=len(features))
    thresholds = np.quantile(latent, [0.25, 0.5, 0.75])
    fitted = fit_ordinal(
        Presence(*np.nonzero(features), features.shape),
        np.searchsorted(thresholds, latent),
        0.0,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.12) and fitted[1] == pytest.approx(
        thresholds, abs=0.12
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    assert model.grades == tuple(TOXIC_WORDS) and list(model.thresholds) == sorted(
        model.thresholds
    )
    unseen_df = documents(
        spark,
        [
            (grade, f"{word.upper()}! {generate_text(500 + grade, 30)}")
            for grade, word in TOXIC_WORDS.items()
        ],
    )
    scores_df = score_severity(unseen_df, model)
    for row in scores_df.collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.expected_severity == pytest.approx(row.doc_id, abs=0.3)
    assert "Exchange" not in get_physical_plan(scores_df)


def test_drop_toxic_preserves_edge_case_rows_and_removes_padded_toxic_text(
    spark, model
):
    toxic_rows = [
        (None, "scoundrel"),
        (8, "blockhead"),
        (20, f"{generate_text(1, 60_000)} scoundrel"),
    ]
    assert to_sorted_tuples(
        drop_toxic(documents(spark, EDGE_CASE_ROWS + toxic_rows), model)
    ) == to_sorted_tuples(documents(spark, EDGE_CASE_ROWS))
    assert score_severity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "grade"), [([], 0), ([(4, 2), (6, 2)], 2), ([(1, 0), (4, 1)], 0)]
)
def test_uninformative_labels_flag_no_documents(spark, rows, grade):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores_df = score_severity(
        docs_df, train_severity(docs_df, labels(spark, rows), "severity", refine=True)
    )
    assert to_sorted_tuples(scores_df.select("toxic", "grade")) == [
        (False, grade)
    ] * len(EDGE_CASE_ROWS)


def test_max_terms_limits_feature_count(examples):
    assert list(
        train_severity(
            *examples, "severity", TrainingConfig(max_examples=80, max_terms=1)
        ).weights
    ) == ["scoundrel"]


def test_holdout_accuracy_with_binary_labels(spark, large_data):
    docs_df = read_table(spark, large_data, "documents")
    labels_df = read_table(spark, large_data, "labels")
    is_holdout = F.col("doc_id") % 4 == 0
    model = train_severity_model(docs_df, labels_df.filter(~is_holdout))
    ground_truth_df = labels_df.filter(is_holdout).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    rates_df = (
        score_severity(docs_df, model)
        .join(ground_truth_df, "doc_id")
        .groupBy("truth")
        .agg(F.avg(F.col("toxic").cast("int")))
    )
    positive_rates = dict(rates_df.collect())
    assert (
        model.grades == (0, 1, 2)
        and positive_rates[True] > 0.9
        and positive_rates[False] < 0.01
    )
