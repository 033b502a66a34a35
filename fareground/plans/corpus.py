"""Corpus loading and feature preparation shared by the complaint jobs."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from fareground.frames import cached, run_concurrently, repartition_small_scan
from fareground.functions import text
from fareground.operators.documents import (
    parse_complaint_fields,
    filter_labelled,
    to_documents,
)
from fareground.operators.quoted_records import join_quoted_lines
from fareground.operators.vocabulary import VOCABULARY_SIZE, Vocabulary
from fareground.scratch import materialize
from fareground.sources.delimited import parse_csv
from fareground.sources.lines import (
    is_archive,
    number_in_file_order,
    read_lines_with_split_start,
    read_numbered_lines,
)
from fareground.sources.schemas import COMPLAINT_FIELDS
from fareground.sources.tables import read_stop_words, read_table


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``complaints`` table in ``data_dir`` as tokenized documents, using that directory's stop words."""
    return to_documents(
        repartition_small_scan(read_table(spark, data_dir, "complaints")),
        read_stop_words(spark, data_dir),
    )


def delivered_documents(
    spark: SparkSession, complaints_path: str, stop_words: Collection[str] = ()
) -> DataFrame:
    """Parse raw complaint text into one document per valid line, keyed by ``line_id``."""
    return to_documents(
        parse_complaint_fields(
            repartition_small_scan(read_numbered_lines(spark, complaints_path))
        ),
        stop_words,
    )


def quoted_documents(
    spark: SparkSession, complaints_path: str, stop_words: Collection[str]
) -> DataFrame:
    """Parse quoted complaint CSV into documents with complete narratives, keyed by their first ``line_id``."""
    records = join_quoted_lines(read_numbered_lines(spark, complaints_path))
    return to_documents(
        materialize(parse_csv(records, COMPLAINT_FIELDS, ["line_id"]), "complaints"),
        stop_words,
    )


def load_corpus_and_fit_vocabulary(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> tuple[DataFrame, Vocabulary]:
    """Return the stored documents and a vocabulary fitted on all of them."""
    documents = load_documents(spark, data_dir)
    return documents, Vocabulary.fit(documents, size)


def materialize_examples(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize the examples to a scratch table to avoid re-tokenizing during training and scoring."""
    return materialize(
        vocabulary.examples(documents).select("doc_id", "label", "features"), "examples"
    )


def materialize_examples_per_vocabulary(
    documents: DataFrame, vocabularies: Sequence[Vocabulary]
) -> list[DataFrame]:
    """Run ``materialize_examples`` for each vocabulary, tokenizing the documents only once."""
    # Cache the tokens as one string: it is smaller than the original text, whereas an array would be larger.
    token_strings = filter_labelled(documents).select(
        "doc_id", "label", text.join_with_spaces("tokens").alias("tokens")
    )
    with cached(token_strings):
        tokenized = token_strings.filter(col("tokens") != "").withColumn(
            "tokens", split("tokens", " ")
        )
        return run_concurrently(
            documents.sparkSession,
            lambda vocabulary: materialize_examples(tokenized, vocabulary),
            vocabularies,
        )


def build_delivery_examples(
    spark: SparkSession,
    complaints_path: str,
    stop_words: Collection[str],
    size: int,
    quoted: bool,
) -> tuple[DataFrame, Vocabulary]:
    """Return materialized examples from raw complaint files and a vocabulary fitted on all their documents.

    ``doc_id`` reuses ``line_id`` when the reader already numbers the lines. For plain text files the examples
    are numbered instead, which avoids copying the input just to assign ids.
    """
    if quoted or is_archive(complaints_path):
        read_documents = quoted_documents if quoted else delivered_documents
        documents = read_documents(
            spark, complaints_path, stop_words
        ).withColumnRenamed("line_id", "doc_id")
        vocabulary = Vocabulary.fit(documents, size)
        return materialize_examples(documents, vocabulary), vocabulary
    documents = to_documents(
        parse_complaint_fields(read_lines_with_split_start(spark, complaints_path)),
        stop_words,
    )
    vocabulary = Vocabulary.fit(documents, size)
    examples = vocabulary.examples(documents).select(
        "file_name", "split_start", "label", "features"
    )
    return number_in_file_order(examples, "doc_id").drop("file_name"), vocabulary
