"""Toxicity severity scoring with ordinal regression on binary bag-of-words features.

Spark draws a bounded sample of labelled documents and selects the terms associated with higher grades.
The model is fitted on the driver and applied as a column expression, so scoring needs no Python UDF or
shuffle. Weights are non-negative, so padding toxic text with benign words cannot lower its score.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.llm.documents import text_or_empty
from searoom.llm.ordinal import Presence, fit_ordinal
from searoom.operators.once import with_columns_no_pushdown
from searoom.storage.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularisation settings for training."""

    # Maximum number of labelled documents, sampled by a hash of doc_id.
    max_examples: int = 30_000
    # Maximum vocabulary size.
    max_terms: int = 2000
    # Minimum log-likelihood ratio for a term's association with higher grades.
    min_evidence: float = 6.0
    # L1 regularisation strength, in log-likelihood per unit of weight.
    penalty: float = 1.5


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with shared term weights, ascending grades and thresholds between adjacent grades."""

    weights: dict[str, float]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def margin(self, text: Column) -> Column:
        """Sum the weights of the distinct terms in the text."""
        if not self.weights:
            return F.lit(0.0)
        terms = list(self.weights)
        weight_map = F.map_from_arrays(F.lit(terms), F.lit(list(self.weights.values())))
        matched_terms = F.sort_array(
            F.array_distinct(F.filter(_tokenize(text), lambda term: term.isin(terms)))
        )
        return F.aggregate(
            matched_terms, F.lit(0.0), lambda acc, term: acc + weight_map[term]
        )

    def is_toxic(self, margin: Column) -> Column:
        """Return whether the probability of a grade above the lowest exceeds 0.5."""
        return margin > self.thresholds[0] if self.weights else F.lit(False)


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    config: TrainingConfig = TrainingConfig(),
    refine: bool = False,
) -> SeverityModel:
    """Train a model on documents (doc_id, text) and labels (doc_id and an integer `grade_col`).

    For binary toxic/clean labels, `refine` splits the highest grade in two: an initial fit identifies the
    toxic terms, and examples whose toxic term count exceeds that grade's median move up one grade.

    Labels with a null id, a null grade or no matching document are ignored. Duplicate texts become one
    example with their highest grade, and null text is treated as empty. With fewer than two grades, the
    model always predicts the only observed grade (or 0) and flags nothing as toxic.
    """
    examples = materialize(
        _sample_examples(docs, labels, grade_col, config.max_examples), "examples"
    )
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = tuple(sorted(grade_counts))
    if len(grades) < 2:
        return SeverityModel({}, grades or (0,), ())
    terms = _select_significant_terms(examples, grade_counts, config)
    features, example_grades = _feature_matrix(examples, terms)
    ranks = np.searchsorted(grades, example_grades)
    weights, thresholds = fit_ordinal(features, ranks, config.penalty)
    if refine:
        features = features.only(weights > 0)
        is_top_grade = example_grades == grades[-1]
        toxic_term_counts = features.margins(np.ones(len(terms)))
        is_promoted = is_top_grade & (
            toxic_term_counts > np.median(toxic_term_counts[is_top_grade])
        )
        if is_promoted.any():
            grades = (*grades, grades[-1] + 1)
            weights, thresholds = fit_ordinal(
                features, ranks + is_promoted, config.penalty
            )
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return SeverityModel(nonzero_weights, grades, tuple(thresholds.tolist()))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return doc_id, toxic, toxic_probability, expected_severity and the median grade for each row.

    Probabilities assume a uniform prior over grades. Text is never truncated, and null text is treated as
    empty. Rows are scored independently, regardless of id. A margin exactly on a threshold gets the lower
    grade. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    margins = with_columns_no_pushdown(
        docs.select("doc_id", "text"), {"margin": model.margin(text_or_empty())}
    )
    margin = F.col("margin")
    exceedance_probs = [
        1 / (1 + F.exp(threshold - margin)) for threshold in model.thresholds
    ]
    grade_steps = [higher - lower for lower, higher in pairwise(model.grades)]
    min_grade = F.lit(model.grades[0])
    expected = sum(
        (step * prob for step, prob in zip(grade_steps, exceedance_probs)),
        min_grade.cast("double"),
    )
    median = sum(
        (
            step * (prob > 0.5).cast("int")
            for step, prob in zip(grade_steps, exceedance_probs)
        ),
        min_grade,
    )
    return margins.select(
        "doc_id",
        model.is_toxic(margin).alias("toxic"),
        (exceedance_probs[0] if exceedance_probs else F.lit(0.0)).alias(
            "toxic_probability"
        ),
        expected.alias("expected_severity"),
        median.alias("grade"),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that `score_severity` flags as toxic, preserving all columns."""
    return docs.filter(~model.is_toxic(model.margin(text_or_empty())))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_examples: int
) -> DataFrame:
    """Return the grade and distinct terms of each sampled text. `max_examples` bounds the broadcast size."""
    sampled_labels = (
        labels.select("doc_id", F.col(grade_col).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .select(
            F.xxhash64("text").alias("example"),
            "grade",
            F.array_distinct(_tokenize(F.col("text"))).alias("terms"),
        )
    )


def _select_significant_terms(
    examples: DataFrame, grade_counts: dict[int, int], config: TrainingConfig
) -> list[str]:
    """Select the terms significantly overrepresented above any grade cutoff, using a G-test."""

    def log_likelihood_ratio(cutoff: int) -> Column:
        base_rate = sum(
            count for grade, count in grade_counts.items() if grade > cutoff
        ) / sum(grade_counts.values())
        rate = F.count_if(F.col("grade") > cutoff) / F.count("*")
        complement_part = F.when(
            rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base_rate))
        ).otherwise(0.0)
        return F.when(
            rate > base_rate,
            F.count("*") * (rate * F.log(rate / base_rate) + complement_part),
        )

    top_terms = (
        examples.select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.greatest(
                F.lit(0.0), *map(log_likelihood_ratio, sorted(grade_counts)[:-1])
            ).alias("evidence")
        )
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "term")
        .limit(config.max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _feature_matrix(
    examples: DataFrame, terms: list[str]
) -> tuple[Presence, np.ndarray]:
    """Collect the binary document-term matrix and the example grades in a deterministic order."""
    vocabulary = F.split(F.lit(" ".join(terms)), " ")
    matched = examples.select(
        "example", "grade", F.array_intersect(vocabulary, "terms").alias("terms")
    )
    table = matched.toArrow().sort_by("example")
    term_lists = table["terms"].combine_chunks()
    term_to_index = {term: index for index, term in enumerate(terms)}
    col_indices = np.array(
        [term_to_index[term] for term in term_lists.flatten().to_pylist()], np.int64
    )
    features = Presence(
        term_lists.value_parent_indices().to_numpy(),
        col_indices,
        (len(table), len(terms)),
    )
    return features, table["grade"].to_numpy()
