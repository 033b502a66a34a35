"""Headerless comma-separated records, one per line, in two dialects.

* *Plain* text is split on every comma, and quotes are treated as literal characters.
* *CSV* may enclose a field in double quotes, with embedded quotes escaped by doubling.

Both map fields to columns by position and ignore extra fields. A missing, empty or malformed field
becomes null without affecting the rest of the record.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, get, raise_error, split, when
from pyspark.sql.types import StructField, StructType

from fareground.frames import pushdown_barrier
from fareground.functions.parsing import parse_as, split_csv, unquote
from fareground.sources.lines import read_lines

_WRITER_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def split_fields(
    lines: DataFrame, field_names: Sequence[str], separator: str = ","
) -> DataFrame:
    """Split ``line`` on ``separator`` into string columns: null if missing, ``''`` if empty."""
    fields = split("line", re.escape(separator), len(field_names) + 1)
    return lines.withColumns(
        {name: get(fields, position) for position, name in enumerate(field_names)}
    )


def csv_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the CSV fields of ``line`` as unquoted string columns."""
    field_columns = {
        name: unquote(get("fields", position))
        for position, name in enumerate(field_names)
    }
    return (
        lines.withColumn("fields", split_csv("line"))
        .withColumns(field_columns)
        .drop("fields")
    )


def _cast_field(field: StructField, strict: bool) -> Column:
    raw = col(field.name)
    parsed = parse_as(raw, field.dataType)
    if not strict:
        return parsed
    message = format_string(f"Unreadable {field.name}: '%s'", raw)
    return when(parsed.isNull() & (raw != ""), raise_error(message)).otherwise(parsed)


def cast_fields(df: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Cast string columns to the types in ``schema``, leaving other columns unchanged.

    With ``strict``, a non-empty field that cannot be parsed fails the job. Every schema column present is
    parsed exactly once, so drop unused columns first.
    """
    typed_columns = {
        field.name: _cast_field(field, strict)
        for field in schema
        if field.name in df.columns
    }
    return pushdown_barrier(df.withColumns(typed_columns))


def parse_csv(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse ``line`` as CSV and return the ``keep`` columns followed by the typed fields."""
    return cast_fields(
        csv_fields(lines, schema.names).select(*keep, *schema.names), schema, strict
    )


def read_plain(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``columns`` (all by default) from plain comma-separated text."""
    raw_df = split_fields(
        read_lines(spark, path).filter(col("line") != ""), schema.names
    )
    return cast_fields(raw_df.select(*columns or schema.names), schema, strict)


def read_csv_fields(
    spark: SparkSession, path: str, field_names: Sequence[str]
) -> DataFrame:
    """Read the non-empty lines of headerless CSV and add their fields as string columns."""
    return csv_fields(read_lines(spark, path).filter(col("line") != ""), field_names)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``columns`` (all by default) from headerless CSV."""
    return cast_fields(
        read_csv_fields(spark, path, schema.names).select(*columns or schema.names),
        schema,
        strict,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as headerless CSV compatible with ``read_csv``."""
    df.write.options(**_WRITER_OPTIONS).csv(path, header=False)
