"""Small metrics reports that model jobs write alongside their predictions."""

import logging

from pyspark.sql import DataFrame, Row

from fareground.frames import collect_bounded
from fareground.sources.tables import stage

_log = logging.getLogger(__name__)

_MAX_REPORT_ROWS = 1_000


def publish_report(report: DataFrame, path: str, title: str) -> list[Row]:
    """Write ``report`` to ``path``, then log and return its rows."""
    rows = collect_bounded(stage(report, path), _MAX_REPORT_ROWS, "report rows")
    for row in rows:
        _log.info("%s: %s", title, row.asDict())
    return rows
