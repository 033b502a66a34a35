"""Parse raw text into typed values. Malformed values become null.

Spark's casts accept more than a feed should contain (``NaN``, ``1d``, ``0x1p3``, a date without a
time), so each value's format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from fareground.functions import ColumnOrName, as_column

# Possessive quantifiers prevent backtracking, so long malformed input is rejected in linear time.
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER = r"\A *+[+-]?+\d++ *+\z"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_string(text: ColumnOrName) -> Column:
    """Return the text untrimmed, or null if it is empty."""
    return nullif(text, lit(""))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``timestamp_ntz`` in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _cast_if_matches(text, _TIMESTAMP, "timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return _cast_if_matches(text, _DATE, "date")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces."""
    number = _cast_if_matches(text, _DECIMAL, "double")
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return _cast_if_matches(text, _INTEGER, "int")


_PARSERS = {
    StringType(): parse_string,
    TimestampNTZType(): parse_timestamp,
    DoubleType(): parse_double,
    IntegerType(): parse_int,
}


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, raising TypeError if the type is unsupported."""
    if data_type not in _PARSERS:
        raise TypeError(f"Cannot read {data_type.simpleString()} values from text")
    return _PARSERS[data_type](text)


def count_occurrences(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of a single ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def split_csv(record: ColumnOrName) -> Column:
    """Split a CSV record into fields, preserving quotes. Commas inside quoted fields are not delimiters.

    ``from_csv`` is avoided because a malformed record can affect other rows: a line with tens of thousands
    of commas fails the job, and the character U+FFFF leaks text into the next record.
    """
    record = as_column(record)
    quote_aware = regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def unquote(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    field = as_column(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
