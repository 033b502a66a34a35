"""Predict a complaint's label from its TF-IDF vector."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    size,
    try_divide,
    when,
)

from fareground.frames import collect_bounded, create_local_df
from fareground.functions import vectors
from fareground.operators.perceptron import fit_perceptron
from fareground.operators.sampling import SEED
from fareground.operators.vocabulary import Vocabulary
from fareground.sources.tables import write_parquet

# Limits model size: there is one weight per label and term, and every task receives all weights.
MAX_LABELS = 10_000
INTERCEPT_INDEX = -1

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Below this size, per-iteration task scheduling overhead outweighs the gradient computation.
_MIN_EXAMPLES_PER_TASK = 5_000
# Up to this size, MLlib's dense copy of the perceptron training data is cheaper than per-iteration Python tasks.
_MAX_DENSE_BYTES = 64 * 1024 * 1024

_LABELS_SCHEMA = "label_index int, label string"


def build_label_index(examples: DataFrame) -> DataFrame:
    """Return ``label_index`` and ``n_examples`` per ``label``, indexed by descending frequency, then by label."""
    counts = examples.groupBy("label").agg(count("*").alias("n_examples"))
    # An unpartitioned window is safe here because there is only one row per class.
    rank = row_number().over(Window.orderBy(desc("n_examples"), "label"))
    return counts.select("label", (rank - 1.0).alias("label_index"), "n_examples")


def count_labels(examples: DataFrame) -> dict[str, int]:
    """Return the number of examples per label, in the order assigned by ``build_label_index``."""
    rows = collect_bounded(build_label_index(examples), MAX_LABELS, "labels")
    return {
        row.label: row.n_examples
        for row in sorted(rows, key=lambda row: row.label_index)
    }


def accuracy() -> Column:
    """Aggregate the fraction of rows where ``predicted_label`` equals ``label``; nulls count as incorrect."""
    return avg(when(col("predicted_label") == col("label"), 1.0).otherwise(0.0))


def accuracy_by(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_scored`` and ``accuracy`` grouped by ``keys``, or overall if no keys are given."""
    return predictions.groupBy(*keys).agg(
        count("*").alias("n_scored"), accuracy().alias("accuracy")
    )


def metrics_per_label(predictions: DataFrame) -> DataFrame:
    """Compute each label's actual, predicted and true positive counts, ``precision``, ``recall`` and ``f1``."""
    exploded = predictions.select(
        posexplode(array("label", "predicted_label")).alias("role", "label"),
        (col("predicted_label") == col("label")).alias("is_right"),
    )
    is_actual = col("role") == 0
    counts = (
        exploded.dropna(subset="label")
        .groupBy("label")
        .agg(
            count_if(is_actual).alias("n_true"),
            count_if(~is_actual).alias("n_predicted"),
            count_if(is_actual & col("is_right")).alias("n_right"),
        )
    )
    return counts.withColumns(
        {
            "precision": try_divide("n_right", "n_predicted"),
            "recall": try_divide("n_right", "n_true"),
            "f1": 2 * col("n_right") / (col("n_true") + col("n_predicted")),
        }
    )


def _build_estimator(
    n_terms: int, hidden_units: int, n_labels: int, seed: int
) -> Estimator:
    params = {"labelCol": "label_index", "maxIter": MAX_ITERATIONS, "tol": TOLERANCE}
    if hidden_units:
        return MultilayerPerceptronClassifier(
            layers=[n_terms, hidden_units, n_labels], seed=seed, **params
        )
    # Equivalent to a perceptron without a hidden layer, but this solver keeps the vectors sparse.
    return LogisticRegression(family="multinomial", regParam=0.0, **params)


@dataclass(frozen=True)
class TextClassifier:
    """A trained model with the vocabulary and labels needed to classify new documents.

    ``model`` is None if the training set was empty, in which case all predictions are null.
    """

    vocabulary: Vocabulary
    labels: tuple[str, ...]
    model: LogisticRegressionModel | MultilayerPerceptronClassificationModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        vocabulary: Vocabulary,
        hidden_units: int = 0,
        seed: int = SEED,
        label_counts: Mapping[str, int] | None = None,
    ) -> "TextClassifier":
        """Train with L-BFGS and no regularization. Uses softmax regression if ``hidden_units`` is 0.

        ``examples`` has ``label`` and ``features`` columns and is scanned repeatedly, so it should be materialized.
        ``label_counts`` specifies the classes, their order and their example counts; by default it is computed
        from ``examples``. ``seed`` controls perceptron weight initialization; softmax regression is deterministic.
        """
        counts = count_labels(examples) if label_counts is None else label_counts
        labels = tuple(counts)
        n_examples = sum(counts.values())
        if not n_examples:
            return cls(vocabulary, (), None)
        estimator = _build_estimator(len(vocabulary), hidden_units, len(labels), seed)
        indexer = StringIndexerModel.from_labels(
            list(labels), "label", "label_index", handleInvalid="skip"
        )
        train_df = examples.select("label", "features").coalesce(
            math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK)
        )
        train_df = indexer.transform(train_df)
        if (
            hidden_units
            and 8 * n_examples * (len(vocabulary) + len(labels)) > _MAX_DENSE_BYTES
        ):
            return cls(vocabulary, labels, fit_perceptron(estimator, train_df))
        return cls(vocabulary, labels, estimator.fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a classifier written by ``save``."""
        saved_labels = spark.read.schema(_LABELS_SCHEMA).parquet(f"{path}/labels")
        labels = tuple(
            row.label
            for row in sorted(collect_bounded(saved_labels, MAX_LABELS, "labels"))
        )
        model = PipelineModel.load(f"{path}/model").stages[0] if labels else None
        return cls(Vocabulary.load(spark, f"{path}/vocabulary"), labels, model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, vocabulary, IDF values and labels to a new path."""
        if self.model is not None:
            PipelineModel([self.model]).save(f"{path}/model")
        self.vocabulary.save(spark, f"{path}/vocabulary")
        write_parquet(
            create_local_df(spark, enumerate(self.labels), _LABELS_SCHEMA).coalesce(1),
            f"{path}/labels",
        )

    def predict(self, vectorized: DataFrame) -> DataFrame:
        """Add the most probable ``predicted_label`` and its ``probability``; both are null for an empty vector."""
        if self.model is None:
            null = lit(None)
            return vectorized.withColumns(
                {
                    "predicted_label": null.cast("string"),
                    "probability": null.cast("double"),
                }
            )
        has_terms = size(vectors.indices("features")) > 0
        label = get(lit(list(self.labels)), col("prediction").cast("int"))
        return self.model.transform(vectorized).select(
            *vectorized.columns,
            when(has_terms, label).alias("predicted_label"),
            when(has_terms, array_max(vector_to_array(col("probability")))).alias(
                "probability"
            ),
        )

    def classify(self, documents: DataFrame) -> DataFrame:
        """Vectorize documents and predict their labels. Requires no shuffle and supports streaming."""
        return self.predict(self.vocabulary.vectorize(documents))

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the softmax regression ``weight`` per ``label`` and ``term_index``; index -1 is the intercept."""
        if isinstance(self.model, MultilayerPerceptronClassificationModel):
            raise ValueError(
                "A model with a hidden layer has no weight per label and term"
            )
        rows = []
        if self.model is not None:
            # MLlib returns an infinite intercept for a single class; any positive value gives the same prediction.
            intercepts = np.nan_to_num(self.model.interceptVector.toArray(), posinf=1.0)
            weight_matrix = np.column_stack(
                [intercepts, self.model.coefficientMatrix.toArray()]
            ).tolist()
            for label, weights in zip(self.labels, weight_matrix):
                rows += [
                    (label, *entry) for entry in enumerate(weights, INTERCEPT_INDEX)
                ]
        return create_local_df(
            spark, rows, "label string, term_index int, weight double"
        )
