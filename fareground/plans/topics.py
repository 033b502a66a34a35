"""Unsupervised topic clustering of complaints."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from fareground.frames import pushdown_barrier
from fareground.functions import text, vectors
from fareground.operators.documents import is_labelled
from fareground.operators.sampling import SEED
from fareground.operators.vocabulary import Vocabulary, leading_words
from fareground.plans.corpus import load_documents
from fareground.scratch import materialize


def _with_topic(vectorized: DataFrame, n_topics: int, seed: int) -> DataFrame:
    """Assign topics using k-means with cosine distance, so that vector magnitude does not affect similarity."""
    if vectorized.isEmpty():
        return vectorized.withColumn("topic", lit(0))
    kmeans = KMeans(
        predictionCol="topic", k=n_topics, distanceMeasure="cosine", seed=seed
    )
    return kmeans.fit(vectorized).transform(vectorized)


def _summarize_topic_products(clustered: DataFrame) -> DataFrame:
    counts = clustered.groupBy(
        "topic", when(is_labelled(), col("label")).alias("label")
    ).count()
    n_labelled = when(isnotnull("label"), col("count"))
    return counts.groupBy("topic").agg(
        F.sum("count").alias("n_complaints"),
        F.min(when(isnotnull("label"), struct(-col("count"), "label")))["label"].alias(
            "leading_label"
        ),
        (F.max(n_labelled) / F.sum(n_labelled)).alias("leading_label_share"),
    )


def complaint_topics(
    spark: SparkSession,
    data_dir: str,
    n_topics: int = 16,
    n_words: int = 8,
    vocabulary_size: int = 512,
    seed: int = SEED,
) -> DataFrame:
    """Cluster complaints by their TF-IDF vectors and list each topic's top terms in ``leading_words``.

    Labels are used only for reporting, not for clustering. A topic whose ``leading_label`` has a low share
    spans multiple products and suggests an issue that the product taxonomy misses. Complaints with an
    all-zero TF-IDF vector are excluded.
    """
    documents = load_documents(spark, data_dir)
    vocabulary = Vocabulary.fit(documents, vocabulary_size, counts_toward_df=lit(True))
    vectorized = pushdown_barrier(
        vocabulary.vectorize(documents).select("label", "features")
    )
    clustered = _with_topic(
        materialize(vectorized.filter(vectors.vector_sum("features") > 0), "vectors"),
        n_topics,
        seed,
    )

    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    top_terms = leading_words(clustered, vocabulary, "topic", n_words)
    topic_keywords = top_terms.groupBy("topic").agg(
        text.join_with_spaces(ranked_terms).alias("leading_words")
    )
    return topic_keywords.join(_summarize_topic_products(clustered), "topic")
