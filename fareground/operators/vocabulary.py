"""Vocabulary fitting and TF-IDF features.

A term's weight in a document is its share of the document's *in-vocabulary* tokens times ``ln(N / df)``,
unsmoothed. N counts all documents; df counts only labelled documents that contain the term. MLlib's ``IDF``
is not used because it applies smoothing and computes both counts over the same rows.

Fitting takes one pass and shuffles one partial count per term and task. Vectorizing takes a second pass
with no shuffle, because the vocabulary is bounded in size and is broadcast to the executors.
"""

import json
import math
import zlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    asc,
    col,
    concat,
    count_if,
    crc32,
    desc,
    first,
    from_json,
    get,
    lit,
    log,
    posexplode,
    split,
    transform,
    try_divide,
    when,
)

from fareground.frames import pushdown_barrier, create_local_df
from fareground.functions import ColumnOrName, text, vectors
from fareground.operators.aggregates import top_n_rows, top_per_group
from fareground.operators.documents import is_labelled, filter_labelled
from fareground.sources.tables import write_parquet

VOCABULARY_SIZE = 128
MAX_VOCABULARY_SIZE = 262_144

# Sentinel term for the row of corpus totals. Tokens are never empty, so it cannot collide with a real term.
CORPUS_TERM = ""

_SAVED_SCHEMA = "terms array<string>, idf array<double>, n_documents bigint"


def compute_term_statistics(
    documents: DataFrame, counts_toward_df: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``term_count`` (occurrences) and ``doc_freq`` for each ``term``, overall or per ``by`` group.

    Only documents matching ``counts_toward_df`` (by default, labelled ones) contribute to ``doc_freq``. The
    ``CORPUS_TERM`` row holds the total token and document counts. This is a single aggregation, so the
    text is tokenized once and a streaming query can maintain the result as state.
    """
    doc_freq_filter = is_labelled() if counts_toward_df is None else counts_toward_df
    doc_freq_terms = array_prepend(
        when(doc_freq_filter, array_distinct("tokens")).otherwise(array()), CORPUS_TERM
    )
    term_arrays = documents.select(*by, "tokens", doc_freq_terms.alias("held"))
    entries = term_arrays.select(
        *by,
        F.size("held").alias("n_held"),
        F.size("tokens").alias("n_tokens"),
        posexplode(concat("held", "tokens")).alias("at", "term"),
    )
    is_doc_freq_entry = col("at") < col("n_held")
    occurrences = (
        when(col("at") == 0, col("n_tokens")).when(is_doc_freq_entry, 0).otherwise(1)
    )
    return entries.groupBy(*by, "term").agg(
        F.sum(occurrences).alias("term_count"),
        count_if(is_doc_freq_entry).alias("doc_freq"),
    )


def leading_terms(statistics: DataFrame, size: int) -> DataFrame:
    """Return the corpus totals (``place`` 1) and the ``size`` most frequent terms, breaking ties alphabetically."""
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"A vocabulary has between 1 and {MAX_VOCABULARY_SIZE} terms, not {size}"
        )
    return top_n_rows(statistics, [desc("term_count"), asc("term")], size + 1)


def build_vocabulary_table(
    statistics: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms with ``term_index``, counts and ``idf`` (null if ``doc_freq`` is 0)."""
    top_terms = leading_terms(statistics, size)
    top_terms = top_terms.withColumn(
        "n_documents", first("doc_freq").over(Window.orderBy("place"))
    )
    return top_terms.filter(col("term") != CORPUS_TERM).select(
        (col("place") - 2).alias("term_index"),
        "term",
        "term_count",
        "doc_freq",
        "n_documents",
        log(try_divide("n_documents", "doc_freq")).alias("idf"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms ordered by feature index, with their IDF values (0 where undefined)."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]
    n_documents: int

    def __len__(self) -> int:
        return len(self.terms)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        size: int = VOCABULARY_SIZE,
        counts_toward_df: Column | None = None,
    ) -> "Vocabulary":
        """Fit a vocabulary of the ``size`` most frequent tokens in ``documents``."""
        return cls.from_statistics(
            compute_term_statistics(documents, counts_toward_df), size
        )

    @classmethod
    def from_statistics(
        cls, statistics: DataFrame, size: int = VOCABULARY_SIZE
    ) -> "Vocabulary":
        """Build a vocabulary of the ``size`` most frequent terms from ``compute_term_statistics`` output."""
        top_terms = leading_terms(statistics, size).collect()
        if not top_terms:
            return cls((), (), 0)
        corpus, *rows = sorted(top_terms, key=lambda row: row.place)
        idf = (
            math.log(corpus.doc_freq / row.doc_freq) if row.doc_freq else 0.0
            for row in rows
        )
        return cls(tuple(row.term for row in rows), tuple(idf), corpus.doc_freq)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary written by ``save``."""
        saved = spark.read.schema(_SAVED_SCHEMA).parquet(path).first()
        return cls(tuple(saved.terms), tuple(saved.idf), saved.n_documents)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms and their IDF values as Parquet to a new path."""
        write_parquet(create_local_df(spark, [astuple(self)], _SAVED_SCHEMA), path)

    def head(self, size: int) -> "Vocabulary":
        """Return the vocabulary truncated to ``size`` terms, equivalent to fitting with that smaller size."""
        return Vocabulary(self.terms[:size], self.idf[:size], self.n_documents)

    def encode(self, tokens_col: str) -> Column:
        """Map the in-vocabulary tokens in ``tokens_col`` to term indices, preserving order and duplicates."""
        # Spark searches arrays and maps linearly, so bucket the terms into a hash table.
        buckets = [{} for _ in range(len(self) + 1)]
        for term_index, term in enumerate(self.terms):
            buckets[zlib.crc32(term.encode()) % len(buckets)][term] = term_index
        hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
        known_tokens = text.keep_words(tokens_col, self.terms)
        return transform(
            known_tokens,
            lambda token: hash_table[(crc32(token) % len(buckets)).cast("int")][token],
        )

    def decode(self, term_index: ColumnOrName) -> Column:
        """Return the term at ``term_index``."""
        return get(self._as_array(), term_index)

    def _as_array(self) -> Column:
        return split(lit(" ".join(self.terms)), " ")

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Replace ``narrative`` and ``tokens`` with sparse vectors and the in-vocabulary token count.

        ``counts`` holds occurrences, ``tf`` the L1-normalized counts and ``features`` the TF-IDF weights. All
        three store the same indices, even where a weight is 0. ``n_known`` is the sum of the counts.
        """
        # MLlib rejects an empty vocabulary; a placeholder term that never occurs also yields empty vectors.
        terms, idf = (self.terms, self.idf) if self.terms else ((CORPUS_TERM,), (0.0,))
        stages = [
            CountVectorizerModel.from_vocabulary(
                list(terms), inputCol="tokens", outputCol="counts"
            ),
            Normalizer(p=1.0, inputCol="counts", outputCol="tf"),
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="features"
            ),
        ]
        weighted = (
            PipelineModel(stages).transform(documents).drop("narrative", "tokens")
        )
        return weighted.withColumn("n_known", vectors.vector_sum("counts").cast("int"))

    def examples(self, documents: DataFrame) -> DataFrame:
        """Vectorize the *examples*: labelled documents that contain at least one vocabulary term."""
        return pushdown_barrier(self.vectorize(filter_labelled(documents))).filter(
            col("n_known") > 0
        )


def explode_vectors(vectorized: DataFrame, keep: str, **columns: str) -> DataFrame:
    """Explode sparse vectors to long format: ``keep``, ``term_index`` and one value column per named vector.

    All vectors in a row must store the same indices. ``entry_no`` is the entry's 0-based position in its row.
    """
    indices = vectors.indices(next(iter(columns.values()))).alias("term_index")
    entries = arrays_zip(
        indices,
        *[vectors.values(vector).alias(name) for name, vector in columns.items()],
    )
    exploded = vectorized.select(keep, posexplode(entries).alias("entry_no", "entry"))
    return exploded.select(keep, "entry.*", "entry_no")


def leading_words(
    vectorized: DataFrame, vocabulary: Vocabulary, group_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` terms by ``mean_weight``, averaged over its documents with a vocabulary term."""
    sums = (
        explode_vectors(vectorized, group_col, tfidf="features")
        .groupBy(group_col, "term_index")
        .agg(
            F.sum("tfidf").alias("weight"),
            count_if(col("entry_no") == 0).alias("n_first"),
        )
    )
    # Each document has exactly one first entry, so the same pass yields the group's document count.
    n_documents = F.sum("n_first").over(Window.partitionBy(group_col))
    means = sums.select(
        group_col,
        vocabulary.decode("term_index").alias("term"),
        (col("weight") / n_documents).alias("mean_weight"),
    )
    return top_per_group(
        means, [group_col], [F.round("mean_weight", 9).desc(), "term"], k
    )
