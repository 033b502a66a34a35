"""Validate raw trip lines before loading them into a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, size, when

from fareground.functions.numeric import all_of, any_of
from fareground.functions.parsing import split_csv
from fareground.operators.trips import COORDINATES, has_position
from fareground.sources.delimited import parse_csv
from fareground.sources.schemas import TRIPS


def is_complete() -> Column:
    """Return whether every field of a parsed trip, other than ``cost``, is non-null."""
    return all_of(col(name).isNotNull() for name in TRIPS.names if name != "cost")


def parse_and_validate(lines: DataFrame, min_fields: int = len(TRIPS)) -> DataFrame:
    """Parse CSV trip lines and add ``reason``, the first failed validation check, or null for a valid line.

    Cost values, coordinate ranges and durations are not validated, since such outliers can still be
    analysed. Validation is stateless, so this also works on streams.
    """
    # Cost is the last field, so only lines with a null cost need to be split again to count their fields.
    has_too_few_fields = isnull("cost") & (size(split_csv("line")) < min_fields)
    reason = (
        when(col("line") == "", "empty")
        .when(has_too_few_fields, "too_few_fields")
        .when(isnull("id"), "no_id")
        .when(isnull("start_ts") | isnull("end_ts"), "bad_time")
        .when(any_of(map(isnull, COORDINATES)), "bad_coordinate")
        .when(~has_position(), "zero_coordinate")
    )
    return parse_csv(lines, TRIPS, keep=lines.columns).withColumn("reason", reason)


def accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the typed trip records for lines that passed validation."""
    return validated_lines.filter(col("reason").isNull()).select(*TRIPS.names)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, each with its rejection ``reason``."""
    return validated_lines.filter(col("reason").isNotNull()).drop(*TRIPS.names)
