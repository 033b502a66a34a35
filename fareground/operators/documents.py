"""Convert raw complaints to *documents*: valid complaints with ``label`` and ``tokens`` columns.

All transformations are shuffle-free and support streaming DataFrames.
"""

from collections.abc import Collection

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from fareground.functions import text
from fareground.sources.delimited import split_fields
from fareground.sources.schemas import COMPLAINT_FIELDS

# Date formats vary. This prefix selects the 2010s and filters out headers and continuation lines.
DATE_PREFIX = "201"


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def parse_complaint_fields(lines: DataFrame) -> DataFrame:
    """Split complaint lines on commas. Quoting is ignored, so a narrative is truncated at its first comma."""
    return split_fields(lines, COMPLAINT_FIELDS.names)


def filter_valid_records(
    complaints: DataFrame, date_prefix: str = DATE_PREFIX
) -> DataFrame:
    """Keep complaints that match ``date_prefix`` and have a narrative. Does not trim or deduplicate."""
    return complaints.filter(
        col("date_received").startswith(date_prefix) & (col("narrative") != "")
    )


def with_label(complaints: DataFrame) -> DataFrame:
    """Add the lowercased product as ``label``, so that case variants map to the same class."""
    return complaints.withColumn("label", lower("product"))


def with_tokens(complaints: DataFrame) -> DataFrame:
    """Tokenize the narrative into a ``tokens`` column."""
    return complaints.withColumn("tokens", text.words("narrative"))


def is_labelled() -> Column:
    """Check that ``label`` is neither null nor empty. The result is never null."""
    return col("label").isNotNull() & (col("label") != "")


def filter_labelled(documents: DataFrame) -> DataFrame:
    """Keep documents that have a label."""
    return documents.filter(is_labelled())


def to_documents(
    complaints: DataFrame, stop_words: Collection[str], date_prefix: str = DATE_PREFIX
) -> DataFrame:
    """Keep valid complaints and add ``label`` and ``tokens``, with stop words removed."""
    documents = with_tokens(with_label(filter_valid_records(complaints, date_prefix)))
    return (
        documents.withColumn("tokens", text.remove_words("tokens", stop_words))
        if stop_words
        else documents
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and ``term``, with its ``term_count`` and the document's ``n_tokens``.

    Terms are counted by run-length encoding each row's sorted token array, which avoids a shuffle.
    """
    tokens = col("tokens")
    sorted_tokens = documents.select("doc_id", sort_array(tokens).alias("tokens"))
    run_ends = transform(
        tokens, lambda token, i: when(~token.eqNullSafe(get(tokens, i + 1)), i)
    )
    runs = sorted_tokens.withColumn("ends", array_compact(run_ends))
    runs = runs.select("*", posexplode_outer("ends").alias("run", "end")).dropna(
        subset="end"
    )
    previous_end = coalesce(get("ends", col("run") - 1), lit(-1))
    return runs.select(
        "doc_id",
        get(tokens, "end").alias("term"),
        (col("end") - previous_end).cast("long").alias("term_count"),
        size(tokens).alias("n_tokens"),
    )
