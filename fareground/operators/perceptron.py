"""Train MLlib's multilayer perceptron with one hidden layer on sparse feature vectors.

MLlib's ``fit`` caches every example as a dense vector (4 KB for 512 terms) and reads it in each pass. This module
caches only the stored entries and uses sparse multiplication for all but the most frequent terms. The initial
weights, loss, solver and resulting model match MLlib's. Only weights and gradients pass through the driver.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row

from fareground.functions import vectors
from fareground.operators.lbfgs import minimize

# Pickle this module by value so that it ships with each task and executors need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block's activations and the weights gathered for a band fit in the CPU cache.
_STACKS_PER_BLOCK = 8
_ENTRIES_PER_BAND = 1024
# Up to this many terms, dense multiplication is faster than gathering weights by index.
_MAX_DENSE_TERMS = 64
# Above this many partitions, gradients are pre-aggregated on the executors.
_MAX_COLLECTED_GRADIENTS = 64

# Sparse matrix rows of similar length: (row indices, column indices, zero-padded values).
Band = tuple[np.ndarray, np.ndarray, np.ndarray]
# A batch of examples: labels, sample weights, flat indices and values of the leading (dense) terms, and the
# remaining entries as bands by example and by term.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[Band], list[Band]]


def _downcast_indices(indices: np.ndarray) -> np.ndarray:
    return indices.astype(np.min_scalar_type(indices.max(initial=0)))


def _build_bands(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> list[Band]:
    """Convert a sparse matrix from coordinate (COO) format to bands, skipping empty rows."""
    sort_order = np.argsort(rows, kind="stable")
    lengths = np.bincount(rows)
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    bands = []
    while len(remaining):
        slots = np.arange(lengths[remaining[0]])
        band_rows, remaining = np.split(
            remaining, [max(1, _ENTRIES_PER_BAND // len(slots))]
        )
        entry_indices = sort_order.take(offsets[band_rows, None] + slots, mode="clip")
        padded = np.where(slots < lengths[band_rows, None], values[entry_indices], 0.0)
        bands.append(
            (
                _downcast_indices(band_rows),
                _downcast_indices(columns[entry_indices]),
                padded[:, None],
            )
        )
    return bands


def _add_product(out: np.ndarray, bands: Iterable[Band], dense: np.ndarray) -> None:
    for band_rows, columns, values in bands:
        out[band_rows] += (values @ dense.take(columns, axis=0))[:, 0]


def _build_blocks(
    n_terms: int, stack_size: int, rows: Iterable[Row]
) -> Iterator[Block]:
    """Pack a partition into blocks. As in MLlib's loss, each stack of ``stack_size`` examples has total weight 1."""
    rows = iter(rows)
    n_dense = min(n_terms, _MAX_DENSE_TERMS)
    while batch := list(islice(rows, _STACKS_PER_BLOCK * stack_size)):
        labels, feature_indices, feature_values = zip(*batch)
        stack_ids = np.arange(len(batch)) // stack_size
        index_lists = (
            range(len(vals)) if idx is None else idx
            for idx, vals in zip(feature_indices, feature_values)
        )
        term_ids = np.fromiter(chain.from_iterable(index_lists), np.int64)
        values = np.fromiter(chain.from_iterable(feature_values), np.float64)
        example_ids = np.repeat(
            np.arange(len(batch)), [len(vals) for vals in feature_values]
        )
        is_sparse = term_ids >= n_dense
        yield (
            np.array(labels, np.int32),
            1 / np.bincount(stack_ids)[stack_ids],
            _downcast_indices((example_ids * n_dense + term_ids)[~is_sparse]),
            values[~is_sparse],
            _build_bands(
                example_ids[is_sparse], term_ids[is_sparse], values[is_sparse]
            ),
            _build_bands(
                term_ids[is_sparse], example_ids[is_sparse], values[is_sparse]
            ),
        )


def _unpack_weights(
    weights: np.ndarray, layers: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return views of the hidden and output layers' weight matrices and biases, following MLlib's layout."""
    n_terms, n_hidden, n_labels = layers
    hidden, output = np.split(weights, [(n_terms + 1) * n_hidden])
    hidden = hidden.reshape(-1, n_hidden)
    output = output.reshape(-1, n_labels)
    return hidden[:-1], hidden[-1], output[:-1], output[-1]


def _partition_loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, blocks: Iterable[Block]
) -> np.ndarray:
    """Return a partition's total sample weight, cross-entropy loss and gradient, packed into one array."""
    hidden_weights, hidden_biases, output_weights, output_biases = _unpack_weights(
        weights, layers
    )
    sums = np.zeros(2 + len(weights))
    term_gradient, *other_gradients = _unpack_weights(sums[2:], layers)
    n_dense = min(layers[0], _MAX_DENSE_TERMS)
    for (
        labels,
        sample_weights,
        dense_indices,
        dense_values,
        example_bands,
        term_bands,
    ) in blocks:
        dense_inputs = np.zeros((len(labels), n_dense))
        dense_inputs.ravel()[dense_indices] = dense_values
        hidden = dense_inputs @ hidden_weights[:n_dense]
        _add_product(hidden, example_bands, hidden_weights)
        with np.errstate(over="ignore"):
            np.exp(np.subtract(-hidden_biases, hidden, out=hidden), out=hidden)
        np.divide(1, np.add(1, hidden, out=hidden), out=hidden)
        # Store examples as columns, because sum and max reductions along short rows are slow.
        logits = output_weights.T @ hidden.T + output_biases[:, None]
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        target_indices = (labels, np.arange(len(labels)))
        sum_exp = exp_logits.sum(axis=0)
        sums[:2] += sample_weights.sum(), sample_weights @ (
            np.log(sum_exp) - logits[target_indices]
        )

        output_deltas = exp_logits * (sample_weights / sum_exp)
        output_deltas[target_indices] -= sample_weights
        hidden_deltas = output_deltas.T @ output_weights.T
        hidden_deltas *= hidden
        hidden_deltas *= 1 - hidden
        gradients = (
            dense_inputs.T @ hidden_deltas,
            hidden_deltas.sum(axis=0),
            hidden.T @ output_deltas.T,
            output_deltas.sum(axis=1),
        )
        for total, gradient in zip(
            [term_gradient[:n_dense], *other_gradients], gradients
        ):
            total += gradient
        _add_product(term_gradient, term_bands, hidden_deltas)
    return sums


def fit_perceptron(
    estimator: MultilayerPerceptronClassifier, train_df: DataFrame
) -> MultilayerPerceptronClassificationModel:
    """Fit a perceptron with one hidden layer using L-BFGS. Matches ``estimator.fit(train_df)`` up to rounding."""
    sc = train_df.sparkSession.sparkContext
    layers = estimator.getLayers()
    features_col = estimator.getFeaturesCol()
    rows = train_df.select(
        estimator.getLabelCol(),
        vectors.indices(features_col),
        vectors.values(features_col),
    ).rdd
    blocks = rows.mapPartitions(
        partial(_build_blocks, layers[0], estimator.getBlockSize())
    )
    depth = 1 if blocks.getNumPartitions() <= _MAX_COLLECTED_GRADIENTS else 2

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        bc_weights = sc.broadcast(weights)
        try:
            sums = blocks.mapPartitions(
                lambda partition: [
                    _partition_loss_and_gradient(layers, bc_weights.value, partition)
                ]
            ).treeReduce(np.add, depth)
        finally:
            bc_weights.destroy()
        return sums[1] / sums[0], sums[2:] / sums[0]

    # With maxIter=0, MLlib only initializes weights or builds a model from the given ones, regardless of the data.
    zero_iter_estimator = estimator.copy({estimator.maxIter: 0})
    single_row_df = train_df.limit(1)
    initial_weights = zero_iter_estimator.fit(single_row_df).weights.toArray()
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = minimize(
            loss_and_gradient,
            initial_weights,
            estimator.getMaxIter(),
            estimator.getTol(),
        )
    finally:
        blocks.unpersist()
    model = zero_iter_estimator.setInitialWeights(Vectors.dense(weights)).fit(
        single_row_df
    )
    model.clear(model.initialWeights)
    return model.copy({model.maxIter: estimator.getMaxIter()})
