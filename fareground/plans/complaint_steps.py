"""Intermediate results of the complaint pipelines, for debugging where a row is changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lower, size, zip_with

from fareground.frames import repartition_small_scan
from fareground.functions import text, vectors
from fareground.operators.documents import (
    filter_labelled,
    term_counts,
    filter_valid_records,
    with_label,
)
from fareground.operators.running import with_row_number
from fareground.operators.sampling import exclude_training_examples, with_split
from fareground.operators.vocabulary import CORPUS_TERM, compute_term_statistics
from fareground.plans.corpus import load_corpus_and_fit_vocabulary, load_documents
from fareground.sources.tables import read_table


def valid_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored complaints from the 2010s that have a narrative."""
    return filter_valid_records(read_table(spark, data_dir, "complaints"))


def labelled_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid complaints that have a label."""
    return filter_labelled(with_label(valid_complaints(spark, data_dir))).select(
        "doc_id", "label"
    )


def numbered_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled complaints with ``doc_no``, a consecutive zero-based row number ordered by ``doc_id``."""
    return with_row_number(labelled_complaints(spark, data_dir), "doc_no", "doc_id")


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid complaints. This is N in the IDF formula."""
    return valid_complaints(spark, data_dir).agg(F.count("*").alias("n_documents"))


def filed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels of the valid complaints."""
    return labelled_complaints(spark, data_dir).select("label").distinct()


def lowercased_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid complaint's label and narrative, lowercased with full Unicode case mapping."""
    complaints = with_label(valid_complaints(spark, data_dir))
    return complaints.select("doc_id", "label", lower("narrative").alias("narrative"))


def complaint_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid complaint's narrative to contain only a-z and spaces."""
    complaints = repartition_small_scan(valid_complaints(spark, data_dir))
    return complaints.select(
        "doc_id", text.normalize_letters("narrative").alias("letters_text")
    )


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid complaint's words, including stop words."""
    complaints = repartition_small_scan(valid_complaints(spark, data_dir))
    return complaints.select(
        "doc_id", text.join_with_spaces(text.words("narrative")).alias("words")
    )


def stop_word_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid complaint's tokens and the number of stop words removed."""
    n_removed = size(text.words("narrative")) - size("tokens")
    return load_documents(spark, data_dir).select(
        "doc_id",
        text.join_with_spaces("tokens").alias("tokens"),
        n_removed.alias("n_removed"),
    )


def complaint_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each complaint."""
    return term_counts(load_documents(spark, data_dir)).drop("n_tokens")


def labelled_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled complaints that contain each term."""
    statistics = compute_term_statistics(
        filter_labelled(load_documents(spark, data_dir))
    )
    return statistics.filter(col("term") != CORPUS_TERM).select("term", "doc_freq")


def complaint_term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's vocabulary terms as ``index:count`` pairs in ascending index order."""
    documents, vocabulary = load_corpus_and_fit_vocabulary(spark, data_dir)
    pairs = zip_with(
        vectors.indices("counts"),
        vectors.values("counts"),
        lambda index, count: concat_ws(":", index, count.cast("long")),
    )
    return vocabulary.examples(documents).select(
        "doc_id", "label", text.join_with_spaces(pairs).alias("terms")
    )


def unseen_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (label, narrative) pairs that have no exact match in the training split."""
    split = with_split(filter_labelled(with_label(valid_complaints(spark, data_dir))))
    return exclude_training_examples(split, ["label", "narrative"]).select(
        "label", "narrative"
    )
