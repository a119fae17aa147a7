"""Random forest wrapper and evaluation metrics shared by both classifiers."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.columns import ColumnOrName, finite_or_null
from searoom.storage.folders import Folder

# Sentinel for missing values. All features are non-negative, so trees can separate it from real values.
_MISSING_VALUE = -1.0
# Round features so that floating-point summation order in Spark cannot change a prediction.
_DECIMALS = 4

_NUM_TREES = 48
_MAX_DEPTH = 8
_EXAMPLES_PER_TASK = 20_000


def feature_array(features: Sequence[ColumnOrName]) -> Column:
    """Assemble numeric columns into the `features` array that Forest expects."""
    values = (
        F.coalesce(F.round(finite_or_null(value), _DECIMALS), F.lit(_MISSING_VALUE))
        for value in features
    )
    return F.array(*values).alias("features")


@dataclass(frozen=True)
class Forest:
    """Random forest classifier for string labels. `trees` is None if trained on fewer than two classes."""

    classes: list[str]
    trees: RandomForestClassificationModel | None

    @classmethod
    def train(cls, examples: DataFrame, fallback: str) -> "Forest":
        """Train a model to predict `label` from `features`. With no examples, it always predicts `fallback`."""
        label_counts = examples.groupBy("label").count().collect()
        classes = sorted(label for label, _ in label_counts) or [fallback]
        if len(classes) == 1:
            return cls(classes, None)
        # Bagging samples by row position, so partition and sort by content to keep training deterministic.
        num_partitions = (
            1 + sum(count for _, count in label_counts) // _EXAMPLES_PER_TASK
        )
        sorted_examples = examples.repartition(
            num_partitions, "features"
        ).sortWithinPartitions("features", "label")
        # Spark infers at most 100 classes unless the label metadata specifies the class count.
        label_meta = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        encoded = sorted_examples.select(
            array_to_vector("features").alias("vector"),
            (F.array_position(F.lit(classes), F.col("label")) - 1)
            .cast("double")
            .alias("label", metadata=label_meta),
        )
        estimator = RandomForestClassifier(
            featuresCol="vector", numTrees=_NUM_TREES, maxDepth=_MAX_DEPTH, seed=0
        )
        return cls(classes, estimator.fit(encoded))

    def save(self, folder: Folder) -> None:
        """Save the model to an empty folder."""
        folder.create_text("classes.json", json.dumps(self.classes))
        if self.trees:
            self.trees.save(f"{folder.path}/trees")

    @classmethod
    def load(cls, folder: Folder) -> "Forest":
        """Load a saved model."""
        classes = json.loads(folder.read_text("classes.json"))
        if len(classes) == 1:
            return cls(classes, None)
        return cls(
            classes, RandomForestClassificationModel.load(f"{folder.path}/trees")
        )

    def score(self, df: DataFrame, positive_class: str) -> DataFrame:
        """Add the `predicted` label and a `score` column with the probability of `positive_class`."""
        if self.trees is None:
            predicted = F.lit(self.classes[0])
            probabilities = F.lit([1.0])
            scored = df
        else:
            predicted = F.lit(self.classes)[F.col("prediction").cast("int")]
            probabilities = vector_to_array("probability")
            scored = self.trees.transform(
                df.withColumn("vector", array_to_vector("features"))
            )
        score = (
            probabilities[self.classes.index(positive_class)]
            if positive_class in self.classes
            else F.lit(0.0)
        )
        return scored.select(
            *df.columns, predicted.alias("predicted"), score.alias("score")
        )


def evaluate_classifier(predictions: DataFrame, positive_class: str) -> dict:
    """Compute accuracy on scored examples, and ROC AUC if both positives and negatives are present."""
    is_positive = F.col("label") == positive_class
    num_examples, num_positives, accuracy = predictions.agg(
        F.count("*"),
        F.count_if(is_positive),
        F.avg((F.col("label") == F.col("predicted")).cast("int")),
    ).first()
    auc = None
    if 0 < num_positives < num_examples:
        scores_and_labels = predictions.select(
            "score", is_positive.cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scores_and_labels
        )
    return {
        "examples": num_examples,
        "positives": num_positives,
        "accuracy": accuracy,
        "area_under_roc": auc,
    }
