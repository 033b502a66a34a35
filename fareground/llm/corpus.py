"""Corpus table readers, model training helpers and settings shared by the jobs and stages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from fareground.llm.domains import DomainClassifier
from fareground.llm.packing import Limits
from fareground.llm.rows import sample_by_hash
from fareground.llm.sentence_svm import SentenceSvm
from fareground.llm.toxicity import fit_toxicity
from fareground.scratch import materialize
from fareground.sources.tables import table_path

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
# Every token of a plain document contributes to the loss, so a lower loss_tokens limit would only add padding.
PACKING_LIMITS = Limits(tokens=1024, segments=64, loss_tokens=1024)

# High-quality text has one domain per language. The mix upsamples smaller languages and downsamples low-quality text.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.17, "fr": 0.17, "es": 0.12, LOW_QUALITY: 0.06}

# Training labels are capped because they are broadcast to avoid shuffling document text.
MAX_TRAINING_LABELS = 400_000

_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from ``data_dir``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_corpus_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set excluded from training. False if ``doc_id`` is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(False))


def read_training_documents(
    spark: SparkSession,
    data_dir: str,
    label: str,
    max_labels: int = MAX_TRAINING_LABELS,
) -> DataFrame:
    """Read the documents for at most ``max_labels`` IDs that have a non-null ``label`` and are not held out.

    If an ID has conflicting labels, the maximum is used.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out() & isnotnull(label)
    )
    labels = sample_by_hash(
        labels.groupBy("doc_id").agg(F.max(label).alias(label)),
        xxhash64("doc_id"),
        max_labels,
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return docs.join(broadcast(materialize(labels, "training-labels")), "doc_id")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SentenceSvm:
    """Train the toxicity model on the labelled documents in ``data_dir``."""
    return fit_toxicity(read_training_documents(spark, data_dir, "toxic"))


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier for the ``DOMAIN_WEIGHTS`` domains on the labelled documents in ``data_dir``."""
    domain = when(col("quality") == 0, LOW_QUALITY).otherwise(col("lang"))
    return DomainClassifier.fit(
        read_training_documents(spark, data_dir, "quality").withColumn("domain", domain)
    )
