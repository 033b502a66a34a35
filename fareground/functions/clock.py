"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Only direct addition and subtraction are used. ``unix_timestamp`` and ``timestampdiff`` convert through the
session time zone and lose an hour when daylight saving time begins.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lpad, weekday

from fareground.functions import ColumnOrName, as_column


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``, or null if either is null."""
    return (as_column(end) - as_column(start)).cast("long")


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return as_column(timestamp).cast("date")


def hour_label(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day as a zero-padded string, ``00`` to ``23``."""
    return lpad(hour(timestamp).cast("string"), 2, "0")


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(calendar_date(timestamp)) + 1
