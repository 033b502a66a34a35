"""Streaming vocabulary updates and complaint classification.

Each ``stream_...`` function replays a data directory through its job and returns the final table.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareground.frames import repartition_small_scan
from fareground.operators.classifier import TextClassifier
from fareground.operators.documents import to_documents
from fareground.operators.vocabulary import (
    VOCABULARY_SIZE,
    leading_terms,
    compute_term_statistics,
    build_vocabulary_table,
)
from fareground.plans.classification import predict_lines, train_classifier
from fareground.plans.corpus import load_documents
from fareground.scratch import new_scratch_path
from fareground.sources.tables import read_stop_words, read_table
from fareground.streaming.replay import replay
from fareground.streaming.sinks import Output


def track_vocabulary(
    complaints: DataFrame,
    output: Output,
    stop_words: Collection[str],
    size: int = VOCABULARY_SIZE,
) -> list[StreamingQuery]:
    """Write the ``size`` most frequent terms and their IDF values to ``vocabulary`` after each micro-batch.

    Exact counts for every term are kept in state. Counts only increase, so the new top terms come from the
    previous top terms and those in the micro-batch, and the rest of the state is never read.
    """
    spark = complaints.sparkSession
    top_terms = output.snapshots(spark, "leading_terms")
    vocabulary = output.snapshots(spark, "vocabulary")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        top_terms.write(
            leading_terms(top_terms.with_changes(batch_df, ["term"], batch_id), size),
            batch_id,
        )
        vocabulary.write(
            build_vocabulary_table(top_terms.read_before(batch_id + 1), size).drop(
                "n_documents"
            ),
            batch_id,
        )

    term_stats = compute_term_statistics(to_documents(complaints, stop_words))
    return [
        output.each_batch(
            term_stats, "vocabulary", write_batch, mode="update", large_state=True
        )
    ]


def route_complaints(
    lines: DataFrame, output: Output, classifier: TextClassifier
) -> list[StreamingQuery]:
    """Append the predicted product of each valid complaint line to ``predictions``."""
    return [output.append(predict_lines(lines, classifier), "predictions")]


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the complaints as a stream and return the final vocabulary with its IDF values."""
    job = partial(track_vocabulary, stop_words=read_stop_words(spark, data_dir))
    return (
        replay(job, repartition_small_scan(read_table(spark, data_dir, "complaints")))
        .snapshots(spark, "vocabulary")
        .read()
    )


def stream_classify_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the complaints table, then predict the product of each streamed line."""
    model_path = new_scratch_path(spark, "classifier")
    train_classifier(load_documents(spark, data_dir)).save(spark, model_path)
    job = partial(route_complaints, classifier=TextClassifier.load(spark, model_path))
    output = replay(
        job, repartition_small_scan(read_table(spark, data_dir, "complaint_lines"))
    )
    return output.appended(spark, "predictions")
