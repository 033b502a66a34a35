"""Word counts, vocabulary building and feature selection for the complaints table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    log,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from fareground.frames import repartition_small_scan
from fareground.functions import text
from fareground.operators.aggregates import top_n_rows, top_per_group
from fareground.operators.documents import (
    english_stop_words,
    filter_labelled,
    term_counts,
    to_documents,
)
from fareground.operators.joins import lookup_join
from fareground.operators.vocabulary import (
    CORPUS_TERM,
    VOCABULARY_SIZE,
    leading_terms,
    compute_term_statistics,
    build_vocabulary_table,
)
from fareground.plans.corpus import load_corpus_and_fit_vocabulary, load_documents
from fareground.scratch import materialize
from fareground.sources.tables import read_stop_words, read_table

_SKETCH_MERGE_GROUPS = 1024


def _compute_corpus_statistics(documents: DataFrame) -> DataFrame:
    return compute_term_statistics(documents, counts_toward_df=lit(True))


def _is_word() -> Column:
    return col("term") != CORPUS_TERM


def complaint_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's letters-only text and its tokens with stop words removed."""
    return load_documents(spark, data_dir).select(
        "doc_id",
        "label",
        text.normalize_letters("narrative").alias("letters_text"),
        text.join_with_spaces("tokens").alias("tokens"),
        F.size("tokens").alias("n_tokens"),
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each term."""
    term_stats = _compute_corpus_statistics(load_documents(spark, data_dir))
    return term_stats.filter(_is_word()).withColumnRenamed("doc_freq", "n_documents")


def top_k_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the most frequent terms with their feature indexes."""
    term_stats = compute_term_statistics(
        load_documents(spark, data_dir), counts_toward_df=lit(False)
    )
    return build_vocabulary_table(term_stats, vocabulary_size).select(
        "term_index", "term", "term_count"
    )


def stop_list_audit(
    spark: SparkSession, data_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each term's stop word flag and vocabulary index under the ``data_dir`` and default stop lists."""
    documents = to_documents(
        repartition_small_scan(read_table(spark, data_dir, "complaints")), stop_words=()
    )
    counts = (
        compute_term_statistics(documents, counts_toward_df=lit(False))
        .filter(_is_word())
        .drop("doc_freq")
    )
    stop_lists = {
        "table": read_stop_words(spark, data_dir),
        "default": english_stop_words(),
    }
    flags = {
        f"in_{name}": text.is_in_word_list("term", stop_words)
        for name, stop_words in stop_lists.items()
    }
    audit = terms = materialize(counts.withColumns(flags), "words")
    for name in stop_lists:
        top_terms = top_n_rows(
            terms.filter(~col(f"in_{name}")),
            [desc("term_count"), "term"],
            vocabulary_size,
        )
        audit = audit.join(
            top_terms.select("term", (col("place") - 1).alias(f"{name}_index")),
            "term",
            "left",
        )
    return audit


def vocabulary_lookup(
    spark: SparkSession, data_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Encode each complaint as a sequence of vocabulary indexes."""
    documents, vocabulary = load_corpus_and_fit_vocabulary(
        spark, data_dir, vocabulary_size
    )
    return documents.withColumn("positions", vocabulary.encode("tokens")).select(
        "doc_id",
        text.join_with_spaces("positions").alias("term_indexes"),
        F.size("positions").alias("n_known"),
        (F.size("tokens") - F.size("positions")).alias("n_unknown"),
    )


def document_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each complaint's top ``k`` terms by TF-IDF, with no limit on vocabulary size."""
    documents = load_documents(spark, data_dir)
    doc_freqs = materialize(
        _compute_corpus_statistics(documents).drop("term_count"), "document-frequencies"
    )
    n_documents = doc_freqs.filter(~_is_word()).select("doc_freq").scalar()
    doc_terms = lookup_join(
        term_counts(documents), doc_freqs, ["term"], popularity="doc_freq"
    )
    tfidf = col("term_count") / col("n_tokens") * log(n_documents / col("doc_freq"))
    scored_terms = doc_terms.select("doc_id", "term", tfidf.alias("tfidf"))
    keywords = top_per_group(
        scored_terms, ["doc_id"], [F.round("tfidf", 9).desc(), "term"], k
    )
    return keywords.select("doc_id", "place", "term", "tfidf")


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (32, 128, 512, 2048, 8192),
) -> DataFrame:
    """Compute token and document coverage for each candidate vocabulary size in ``sizes``.

    Each vocabulary is a prefix of the largest, so a complaint is covered once the size reaches the rank
    of its top-ranked term. Two passes over the corpus are therefore enough for any number of sizes.
    """
    documents = load_documents(spark, data_dir)
    top_terms = leading_terms(_compute_corpus_statistics(documents), max(sizes))
    # Rank 0 holds the corpus totals. At most ``max(sizes)`` other rows are broadcast.
    terms = materialize(top_terms.withColumn("rank", col("place") - 1), "terms")
    tokens = documents.select("doc_id", explode_outer("tokens").alias("term"))
    min_ranks = (
        tokens.join(broadcast(terms), "term")
        .groupBy("doc_id")
        .agg(F.min("rank").alias("rank"))
    )
    newly_covered = min_ranks.groupBy("rank").agg(count("*").alias("n_newly_covered"))

    def sum_over_ranks(column: str, first_rank: int, last_rank: int) -> Column:
        return coalesce(
            F.sum(when(col("rank").between(first_rank, last_rank), col(column))), lit(0)
        )

    def build_coverage_struct(size: int) -> Column:
        return struct(
            lit(size).alias("vocabulary_size"),
            least(lit(size), coalesce(F.max("rank"), lit(0))).alias("n_terms"),
            sum_over_ranks("term_count", 0, 0).alias("n_tokens"),
            sum_over_ranks("term_count", 1, size).alias("n_tokens_covered"),
            sum_over_ranks("doc_freq", 0, 0).alias("n_documents"),
            sum_over_ranks("n_newly_covered", 1, size).alias("n_documents_covered"),
            sum_over_ranks("doc_freq", 1, size).alias("n_entries"),
        )

    rank_stats = terms.unionByName(newly_covered, allowMissingColumns=True)
    return rank_stats.agg(
        array(*map(build_coverage_struct, sizes)).alias("sizes")
    ).select(inline("sizes"))


def term_label_chi_square(
    spark: SparkSession, data_dir: str, min_documents: int = 5
) -> DataFrame:
    """Score each term's association with the product label, as an alternative to frequency-based selection.

    The score is Pearson's chi-square statistic for term presence against the label. Only observed
    (term, label) pairs are counted; labels that never co-occur with a term are added in closed form.
    """
    documents = filter_labelled(load_documents(spark, data_dir))
    label_sizes = materialize(
        documents.groupBy("label").agg(count("*").alias("label_size")), "label-sizes"
    )
    label_terms = documents.select(
        "label", explode(array_distinct("tokens")).alias("term")
    )
    contingency = label_terms.groupBy("term", "label").agg(count("*").alias("observed"))
    contingency = lookup_join(
        contingency, label_sizes, ["label"], popularity="label_size"
    ).withColumns(
        {
            "doc_freq": F.sum("observed").over(Window.partitionBy("term")),
            "n_documents": label_sizes.agg(F.sum("label_size").cast("double")).scalar(),
        }
    )

    n_docs = col("n_documents")
    n_present = col("doc_freq").cast("double")
    n_label = col("label_size")
    n_absent = n_docs - n_present
    chi2_seen = F.sum(
        F.pow(col("observed") * n_docs - n_label * n_present, 2) / n_label
    ) / (n_present * n_absent)
    chi2_unseen = (n_docs - F.sum(n_label)) * n_present / n_absent
    return (
        contingency.filter((n_present >= min_documents) & (n_absent > 0))
        .groupBy("term", "doc_freq", "n_documents")
        .agg((chi2_seen + chi2_unseen).alias("chi_square"))
        .drop("n_documents")
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find vocabulary candidates with a fixed-size frequent-items sketch that discards rare terms.

    Every term with a relative frequency of at least ``1 / one_in`` is returned, and none below half that
    threshold. The estimation error is at most a quarter of the threshold; ``n_tokens`` is exact.
    """
    tokens = (
        load_documents(spark, data_dir)
        .select(explode_outer("tokens").alias("term"))
        .dropna()
    )
    # The sketch's count error is less than 3 * n_tokens / max_items_tracked.
    max_items_tracked = lit(12 * one_in)
    # Merge sketches in two stages so that no single task receives one from every scan task.
    sketches = tokens.groupBy(
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS))
    ).agg(
        call_function("approx_top_k_accumulate", col("term"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n_tokens"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_terms = call_function("approx_top_k_estimate", merged_sketch, lit(2 * one_in))
    summary = sketches.groupBy(lit("all")).agg(
        top_terms.alias("leaders"), F.sum("n_tokens").alias("n_tokens")
    )
    counts = summary.select(inline("leaders").alias("term", "approx_count"), "n_tokens")
    return counts.filter(col("approx_count") >= col("n_tokens") * 0.75 / one_in)
