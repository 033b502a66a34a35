"""SparkSession builders for the CLI and tests.

The jobs accept any session: they work with ANSI mode on or off and in any time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Adaptive query execution sizes shuffle partitions and output files, and handles join skew missed by sampling.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fareground").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with minimal logging and one shuffle partition per core."""
    local_defaults = {
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", {**local_defaults, **(settings or {})})
