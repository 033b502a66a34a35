"""Reassemble quoted, multi-line CSV records from individual lines.

Spark's ``multiLine`` reader processes each file in a single task. This module assigns lines to records using a
running count of double quotes per file, so even a single large file is read in parallel.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    shiftright,
    sort_array,
    struct,
    when,
)

from fareground.functions.parsing import count_occurrences
from fareground.operators.joins import with_join_hint
from fareground.operators.running import with_exclusive_running_total
from fareground.scratch import materialize

_log = logging.getLogger(__name__)

# Each record becomes a single row, which must fit in a task's memory.
MAX_RECORD_BYTES = 256 * 1024 * 1024

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = f'(?:"{_INSIDE_QUOTES}"|[^,"]*+)'
# Matches a sequence of fields where only the last may have an unclosed quote.
_WELL_FORMED_LINE = rf'\A(?:{_FIELD},)*+(?:{_FIELD}\r?|"{_INSIDE_QUOTES})\z'
_RECORD_KEY = ("file_name", "record_no")


def join_quoted_lines(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per CSV record, with its first ``line_id``, its ``file_name`` and its text as ``line``.

    Empty lines between records are skipped. A file is malformed from the first multi-line record caused by a
    mid-field or unclosed quote. From that point on, each line is treated as a separate record and a warning is
    logged. Raises ``ValueError`` if a well-formed multi-line record exceeds ``max_record_bytes``.
    """
    # Lines with an odd number of quotes alternately open and close a multi-line record.
    lines = lines.withColumn("toggles", count_occurrences("line", '"') % 2)
    lines = with_exclusive_running_total(
        lines, "toggles_before", col("toggles"), "line_id", within=["file_name"]
    )
    is_continuation = col("toggles_before") % 2 == 1
    record_no = when(
        is_continuation | (col("toggles") == 1), shiftright("toggles_before", 1)
    )
    lines = lines.withColumns({"continues": is_continuation, "record_no": record_no})

    malformed_files = _find_malformed_files(
        lines.filter(isnotnull("record_no")), max_record_bytes
    )
    lines = lines.join(
        with_join_hint(malformed_files, "broadcast"), "file_name", "left"
    )
    is_multiline = isnotnull("record_no") & (
        isnull("broken_from") | (col("line_id") < col("broken_from"))
    )
    single_lines = lines.filter(~is_multiline).select("line_id", "file_name", "line")
    text = array_join(sort_array(collect_list(struct("line_id", "line")))["line"], "\n")
    merged = (
        lines.filter(is_multiline)
        .groupBy(*_RECORD_KEY)
        .agg(F.min("line_id").alias("line_id"), text.alias("line"))
    )
    return single_lines.unionByName(merged.select(*single_lines.columns)).filter(
        col("line") != ""
    )


def _find_malformed_files(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return each malformed file with ``broken_from``, the line where its first malformed record starts.

    Lines are validated individually, so no record is assembled in memory.
    """
    requoted_line = when(col("continues"), concat(lit('"'), "line")).otherwise(
        col("line")
    )
    records = lines.groupBy(*_RECORD_KEY).agg(
        F.min("line_id").alias("line_id"),
        (
            bool_and(requoted_line.rlike(_WELL_FORMED_LINE)) & (F.sum("toggles") == 2)
        ).alias("is_sound"),
        (F.sum(octet_length("line") + 1) > max_record_bytes).alias("is_too_large"),
    )
    errors = records.filter(~col("is_sound") | col("is_too_large")).groupBy("file_name")
    first_errors = errors.agg(
        F.min("line_id").alias("broken_from"),
        min_by("is_sound", "line_id").alias("is_sound"),
    )
    first_errors = materialize(first_errors, "quoting-faults")
    if worst_error := first_errors.orderBy(desc("is_sound"), "file_name").first():
        location = f"line {worst_error.broken_from} of {worst_error.file_name}"
        if worst_error.is_sound:
            raise ValueError(
                f"The record at {location} has more than {max_record_bytes} bytes"
            )
        _log.warning(
            "Quoting is broken in %d file(s), for example from %s",
            first_errors.count(),
            location,
        )
    return first_errors.drop("is_sound")
