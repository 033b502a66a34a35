"""Deterministic sampling, train/test splitting and fold assignment.

Each assignment depends only on a key and a seed, so it needs no shuffle, is independent of partitioning,
and is stable across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    floor,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fareground.functions.numeric import deterministic_uniform

SEED = 1234
TRAIN_FRACTION = 0.75


def _validate_fraction(share: float) -> float:
    if not 0 <= share <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {share}")
    return share


def sample_by_key(df: DataFrame, key: str, share: float, seed: int = SEED) -> DataFrame:
    """Sample a fraction ``share`` of the non-null keys and return all of their rows.

    Tables sampled with the same seed keep the same keys, so they can still be joined.
    """
    # Use xxhash64 because this runs on every row of the largest tables, where MD5 would cost more than the scan.
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
    return df.filter(isnotnull(key) & (uniform_hash < _validate_fraction(share)))


def with_split(
    examples: DataFrame,
    share: float = TRAIN_FRACTION,
    seed: int = SEED,
    share_by_label: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``is_train``, derived from ``doc_id`` and true with probability ``share`` within each ``label``.

    ``share_by_label`` overrides the probability for individual labels.
    """
    probability = lit(_validate_fraction(share))
    for label, label_share in (share_by_label or {}).items():
        probability = when(
            col("label") == label, _validate_fraction(label_share)
        ).otherwise(probability)
    return examples.withColumn(
        "is_train", deterministic_uniform("doc_id", seed) < probability
    )


def with_fold(df: DataFrame, key: str, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a uniformly distributed, zero-based ``fold``. Rows with the same ``key`` get the same fold."""
    return df.withColumn(
        "fold", floor(deterministic_uniform(key, seed) * n_folds).cast("int")
    )


def exclude_training_examples(
    examples: DataFrame, dedup_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct values of ``dedup_cols`` that do not appear in the training set.

    Equivalent to ``EXCEPT DISTINCT`` against the training rows, so duplicates of training examples cannot leak
    into the test set. Each result row includes its minimum ``doc_id`` and its ``n_copies``. Uses one aggregation
    and no join, so heavily duplicated rows are combined before the shuffle.
    """
    groups = examples.groupBy(*dedup_cols).agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_copies"),
        bool_or("is_train").alias("seen"),
    )
    return groups.filter(~col("seen")).drop("seen")
