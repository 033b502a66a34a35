"""Score and filter documents for toxicity with ``sentence_svm``.

The model is fitted on a bounded sample and consists of a few hundred words and weights. Scoring takes a
single pass over the full texts, without a shuffle.
"""

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length, xxhash64

from fareground.frames import create_local_df
from fareground.llm.batches import bytes_udf
from fareground.llm.rows import sample_by_hash, text_or_empty
from fareground.llm.sentence_svm import N_LANDMARKS, SentenceSvm
from fareground.scratch import materialize

THRESHOLD = 0.5

# Per-label limits on the training sample.
MAX_TRAINING_TEXTS = 20_000
MAX_TRAINING_BYTES = 3 << 20


def sample_training_data(
    labelled: DataFrame, max_texts: int, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Sample distinct (text, label) pairs by hash, up to ``max_texts`` and ``max_bytes`` per label."""
    df = labelled.select(
        text_or_empty().cast("binary").alias("text"),
        col("toxic").cast("int").alias("label"),
    )
    df = df.filter(col("label").isin(0, 1)).withColumn(
        "draw", xxhash64("text", "label")
    )
    sizes = materialize(
        df.select("draw", "label", length("text").alias("size")).distinct(),
        "labelled-sizes",
    )
    sampled_hashes, bytes_used = [], Counter()
    for label in 0, 1:
        for row_hash, _, size in sample_by_hash(
            sizes.filter(col("label") == label), col("draw"), max_texts
        ).collect():
            if bytes_used[label] + size <= max_bytes:
                bytes_used[label] += size
                sampled_hashes.append((row_hash,))
    sample = df.join(
        broadcast(create_local_df(labelled.sparkSession, sampled_hashes, "draw long")),
        "draw",
    ).distinct()
    return [(bytes(text), label) for _, text, label in sorted(sample.collect())]


def fit_toxicity(
    labelled: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    n_landmarks: int = N_LANDMARKS,
) -> SentenceSvm:
    """Fit a model on sentences or documents with ``text`` and ``toxic``, sampled by ``sample_training_data``.

    Labels other than 0 and 1 are ignored, and duplicate rows count once. With no labelled rows, the model
    classifies every text as non-toxic.
    """
    sample = sample_training_data(labelled, max_texts, max_bytes)
    return SentenceSvm.fit(
        [text for text, _ in sample], [label for _, label in sample], n_landmarks
    )


def save_model(spark: SparkSession, model: SentenceSvm, path: str) -> None:
    """Write a model as JSON to a new path."""
    create_local_df(spark, [(json.dumps(asdict(model)),)], "model string").coalesce(
        1
    ).write.text(path)


def load_model(spark: SparkSession, path: str) -> SentenceSvm:
    """Load a model written by ``save_model``."""
    fields = json.loads(spark.read.text(path).first()[0])
    return SentenceSvm(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )


def toxicity_score(model: SentenceSvm, column: str = "text") -> Column:
    """Return a score from 0 to 1 that depends only on the text. Null and empty texts score as non-toxic."""

    def init_scorer() -> Callable[[pa.Array], pa.Array]:
        score = model.scorer()
        return lambda texts: pa.array(score(texts.to_pylist()))

    return bytes_udf(init_scorer, "double")(text_or_empty(column))


def drop_toxic(
    docs: DataFrame, model: SentenceSvm, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.filter(toxicity_score(model) < threshold)
