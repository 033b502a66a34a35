"""Read and write Parquet tables, including the inputs stored as ``NAME.parquet`` in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareground.frames import collect_bounded
from fareground.sources import schemas
from fareground.sources.filesystem import entry_names

# The stop list is configuration shipped with every task, so it must stay small.
MAX_STOP_WORDS = 100_000

# Matches data files, plus the output committers' hidden markers and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*\.parquet|_SUCCESS|_temporary|__magic.*|\..*\.crc|\.spark-staging-.*"
)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table. The explicit schema avoids a Spark job to infer it from file footers."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` to a new path or, with ``replace``, overwrite previous or partial output.

    A path containing anything other than Spark's Parquet output is never overwritten, so a wrong
    argument cannot delete raw input files or a data directory.
    """
    if replace and not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, entry_names(df.sparkSession, path))
    ):
        raise FileExistsError(f"{path} holds something other than earlier output")
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def stage(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` with ``write_parquet`` and read it back."""
    write_parquet(df, path, replace)
    return read_parquet(df.sparkSession, path, df.schema)


def stage_bucketed(
    df: DataFrame, table_name: str, path: str, key: str, n_buckets: int
) -> DataFrame:
    """Write ``df`` to a new path as the catalog table ``table_name``, bucketed by ``key``, and return it.

    Tables with matching bucketing join without a shuffle. Rebalancing produces one file per bucket, but
    splits a skewed bucket across several tasks.
    """
    if entry_names(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists")
    writer = (
        df.hint("rebalance", n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    return df.sparkSession.table(table_name)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def delivery_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the raw trip lines and vendor lines in ``data_dir``."""
    return table_path(data_dir, "trip_lines"), table_path(data_dir, "vendor_lines")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` from ``data_dir``."""
    return read_parquet(
        spark, table_path(data_dir, table_name), schemas.TABLES[table_name]
    )


def read_trip_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``trips`` and ``trip_vendors`` tables from ``data_dir``."""
    return read_table(spark, data_dir, "trips"), read_table(
        spark, data_dir, "trip_vendors"
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the stop words in ``data_dir`` into a sorted list."""
    rows = collect_bounded(
        read_table(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "stop words"
    )
    return sorted(row.word for row in rows)
