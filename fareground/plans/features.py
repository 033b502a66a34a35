"""TF-IDF features and train/test splits for the stored complaints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, size

from fareground.functions import text, vectors
from fareground.operators.classifier import build_label_index
from fareground.operators.documents import filter_labelled
from fareground.operators.sampling import (
    SEED,
    TRAIN_FRACTION,
    exclude_training_examples,
    with_split,
)
from fareground.operators.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    leading_words,
    compute_term_statistics,
    explode_vectors,
    build_vocabulary_table,
)
from fareground.plans.corpus import (
    delivered_documents,
    load_corpus_and_fit_vocabulary,
    load_documents,
)
from fareground.scratch import materialize, new_scratch_path
from fareground.sources.tables import stage, table_path, write_parquet


def _load_vector_entries(
    spark: SparkSession, data_dir: str, vocabulary_size: int, **columns: str
) -> DataFrame:
    documents, vocabulary = load_corpus_and_fit_vocabulary(
        spark, data_dir, vocabulary_size
    )
    return explode_vectors(
        vocabulary.vectorize(filter_labelled(documents)), "doc_id", **columns
    ).drop("entry_no")


def _load_example_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's ``doc_id`` and ``label``. One vocabulary term qualifies, so vectorization is skipped."""
    documents, vocabulary = load_corpus_and_fit_vocabulary(spark, data_dir)
    return (
        filter_labelled(documents)
        .filter(text.has_any_word("tokens", vocabulary.terms))
        .select("doc_id", "label")
    )


def term_frequency(
    spark: SparkSession, data_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each vocabulary term's count per labelled complaint and its share of the in-vocabulary tokens."""
    entries = _load_vector_entries(
        spark, data_dir, vocabulary_size, term_count="counts", tf="tf"
    )
    return entries.withColumn("term_count", col("term_count").cast("long"))


def inverse_document_frequency(
    spark: SparkSession, data_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the document frequency and unsmoothed IDF of each vocabulary term found in a labelled complaint."""
    table = build_vocabulary_table(
        compute_term_statistics(load_documents(spark, data_dir)), vocabulary_size
    )
    return table.filter(col("doc_freq") > 0).drop("term_count")


def tfidf_weights(
    spark: SparkSession, data_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the TF-IDF weight of each vocabulary term in each labelled complaint that contains it."""
    return _load_vector_entries(spark, data_dir, vocabulary_size, tfidf="features")


def sparse_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Write the feature table (``doc_id``, ``label``, sparse ``features``) and return a summary of each vector."""
    documents, vocabulary = load_corpus_and_fit_vocabulary(
        spark, data_dir, vocabulary_size
    )
    examples = vocabulary.examples(documents).select("doc_id", "label", "features")
    return stage(examples, output or new_scratch_path(spark, "features")).select(
        "doc_id",
        "label",
        vectors.size("features").alias("vector_size"),
        text.join_with_spaces(vectors.indices("features")).alias("term_indexes"),
        vectors.vector_sum("features").alias("weight_sum"),
        array_max(vectors.values("features")).alias("top_weight"),
        vectors.norm("features").alias("weight_norm"),
    )


def weigh_delivery(
    spark: SparkSession, complaints_path: str, vocabulary_path: str
) -> DataFrame:
    """Compute TF-IDF weights for raw complaint lines using a saved vocabulary, without refitting."""
    vocabulary = Vocabulary.load(spark, vocabulary_path)
    vectorized = vocabulary.vectorize(delivered_documents(spark, complaints_path))
    return explode_vectors(vectorized, "line_id", tfidf="features").drop("entry_no")


def tfidf_for_new_complaints(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on the stored complaints, then reload it to compute TF-IDF for new complaints."""
    vocabulary_path = vocabulary_path or new_scratch_path(spark, "vocabulary")
    Vocabulary.fit(load_documents(spark, data_dir)).save(spark, vocabulary_path)
    return weigh_delivery(
        spark, table_path(data_dir, "complaint_lines"), vocabulary_path
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels of the examples by descending frequency."""
    return build_label_index(_load_example_labels(spark, data_dir))


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return all examples with an ``is_train`` flag, true for about ``train_share`` of each product's examples."""
    return with_split(_load_example_labels(spark, data_dir), train_share, seed)


def holdout_except_train(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Build a reproducible test set of the distinct labelled vectors that are not in the training split.

    Writes the ``label`` and ``features`` of both sets to ``train`` and ``test`` under ``output``, and returns
    a summary of each test row.
    """
    output = output or new_scratch_path(spark, "holdout")
    documents, vocabulary = load_corpus_and_fit_vocabulary(spark, data_dir)
    examples = vocabulary.examples(documents).select(
        "doc_id", "label", "tf", "features"
    )
    split = materialize(with_split(examples, train_share, seed), "split")
    test = materialize(
        exclude_training_examples(split, ["label", "tf", "features"]).drop("tf"),
        "unseen",
    )
    write_parquet(
        split.filter("is_train").select("label", "features"), f"{output}/train"
    )
    write_parquet(test.select("label", "features"), f"{output}/test")
    return test.select(
        "doc_id",
        "label",
        "n_copies",
        size(vectors.indices("features")).alias("n_terms"),
    )


def label_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` vocabulary terms by mean TF-IDF weight over each product's examples."""
    documents, vocabulary = load_corpus_and_fit_vocabulary(spark, data_dir)
    top_terms = leading_words(
        vocabulary.vectorize(filter_labelled(documents)), vocabulary, "label", k
    )
    return top_terms.select("label", "place", "term", "mean_weight")
