"""Parsing and data quality jobs for raw complaint lines that are split on every comma."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lower, when

from fareground.functions import text
from fareground.functions.parsing import count_occurrences
from fareground.operators.documents import (
    DATE_PREFIX,
    parse_complaint_fields,
    to_documents,
    filter_valid_records,
    with_label,
    with_tokens,
)
from fareground.operators.running import with_row_number
from fareground.operators.vocabulary import VOCABULARY_SIZE, Vocabulary
from fareground.sources.lines import read_lines, read_numbered_lines
from fareground.sources.tables import read_stop_words, table_path


def split_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid complaint lines into lowercased records; ``doc_no`` numbers the labelled ones in file order."""
    records = filter_valid_records(
        parse_complaint_fields(
            read_numbered_lines(spark, table_path(data_dir, "complaint_lines"))
        )
    )
    numbered = with_row_number(records, "doc_no", "line_id", where=col("product") != "")
    narrative = lower("narrative").alias("narrative")
    return with_label(numbered).select(
        "line_id", "doc_no", "date_received", "label", narrative
    )


def complaint_line_funnel(
    spark: SparkSession, data_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Count, per file, the lines each cleaning rule drops before training and the lines truncated at a comma."""
    lines = parse_complaint_fields(
        read_lines(spark, table_path(data_dir, "complaint_lines"))
    )
    vocabulary = Vocabulary.fit(
        to_documents(lines, read_stop_words(spark, data_dir)), vocabulary_size
    )
    outcome = (
        when(isnull("narrative"), "too_few_fields")
        .when(~col("date_received").startswith(DATE_PREFIX), "wrong_date")
        .when(col("narrative") == "", "empty_text")
        .when(col("product") == "", "no_label")
        .when(text.has_any_word("tokens", vocabulary.terms), "usable")
        .otherwise("no_term")
    )
    return (
        with_tokens(lines)
        .groupBy("file_name", outcome.alias("outcome"))
        .agg(
            count("*").alias("n_lines"),
            count_if(count_occurrences("line", ",") > 2).alias("n_cut"),
        )
    )
