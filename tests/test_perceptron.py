"""Test sparse multilayer perceptron training against MLlib's dense implementation. All examples are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from fareground.operators.classifier import TextClassifier
from fareground.operators.lbfgs import minimize
from fareground.operators.perceptron import fit_perceptron
from fareground.operators.vocabulary import Vocabulary


def generate_noisy_examples(n_examples, n_terms, n_labels):
    rng = random.Random(8)
    for _ in range(n_examples):
        terms = rng.sample(range(n_terms), 3)
        yield terms[0] % n_labels, Vectors.sparse(
            n_terms, {term: rng.random() for term in terms}
        )


@pytest.mark.parametrize(
    ("n_terms", "n_labels", "n_tasks", "iterations", "tolerance"),
    [(150, 3, 2, 20, 1e-6), (12, 3, 1, 100, 0.02), (12, 1, 1, 100, 1e-6)],
)
def test_weights_match_mllib(spark, n_terms, n_labels, n_tasks, iterations, tolerance):
    edge_cases = [(0, Vectors.dense([0.1] * n_terms)), (0, Vectors.sparse(n_terms, {}))]
    rows = [*generate_noisy_examples(2200, n_terms, n_labels), *edge_cases]
    train_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_tasks), ["label", "features"]
    )
    estimator = MultilayerPerceptronClassifier(
        layers=[n_terms, 5, n_labels], seed=3, maxIter=iterations, tol=tolerance
    )
    weights = fit_perceptron(estimator, train_df).weights.toArray()
    assert weights == pytest.approx(estimator.fit(train_df).weights.toArray(), abs=1e-6)


def test_perceptron_trains_without_caching_dense_vectors(spark, tmp_path):
    n_examples, n_terms = 2000, 8192
    rows = [
        (str(label), features)
        for label, features in generate_noisy_examples(n_examples, n_terms, 3)
    ]
    examples_df = spark.createDataFrame(rows, ["label", "features"])
    vocabulary = Vocabulary(
        tuple(map(str, range(n_terms))), (1.0,) * n_terms, n_examples
    )
    cached_bytes = []
    with ThreadPoolExecutor(1) as pool:
        fit_future = pool.submit(TextClassifier.fit, examples_df, vocabulary, 4)
        while wait([fit_future], timeout=0.05).not_done:
            storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
            cached_bytes.append(
                sum(info.memSize() + info.diskSize() for info in storage_info)
            )
    classifier = fit_future.result()
    assert 0 < max(cached_bytes) < 500 * n_examples

    classifier.save(spark, str(tmp_path))
    loaded_model = TextClassifier.load(spark, str(tmp_path)).model
    assert loaded_model.weights == classifier.model.weights
    assert (
        loaded_model.getLayers(),
        loaded_model.getMaxIter(),
        loaded_model.getTol(),
    ) == ([n_terms, 4, 3], 100, 1e-6)


def test_lbfgs_minimizes_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        residual = y - x * x
        return (1 - x) ** 2 + 100 * residual**2, np.array(
            [2 * (x - 1) - 400 * x * residual, 200 * residual]
        )

    assert minimize(rosenbrock, np.array([-1.2, 1.0]), 100, 1e-9) == pytest.approx(
        [1, 1]
    )
