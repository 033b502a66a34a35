"""Read and write raw text, one row per line.

Input is either text files (a file, directory or glob) or a *line archive*: a Parquet table with the
``schemas.LINES`` schema, identified by a path ending in ``.parquet``. Every job that reads raw text
accepts both.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from fareground.frames import repartition_small_scan
from fareground.scratch import materialize
from fareground.sources import schemas
from fareground.sources.tables import read_parquet


def is_archive(path: str) -> bool:
    """Return whether ``path`` refers to a line archive rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def to_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` (the full path) and ``line`` from a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    if is_archive(path):
        return read_parquet(spark, path, schemas.LINES).drop("line_id")
    return to_lines_with_file_name(spark.read.text(path))


def read_lines(
    spark: SparkSession, path: str, files: Collection[str] | None = None
) -> DataFrame:
    """Read the input as ``file_name`` and ``line`` columns.

    ``files`` limits the scan to the given names, as returned by ``list_files``. Other text files are not
    opened, and archive row groups that contain only other files are skipped.
    """
    lines = _scan_text(spark, path)
    return repartition_small_scan(
        lines if files is None else lines.filter(col("file_name").isin(list(files)))
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each input line with its ``line_id``.

    Archives already contain ids. Lines from text files are numbered from 1 in file path order, which
    requires a scratch copy; prefer ``read_lines`` when order does not matter.
    """
    if is_archive(path):
        return read_parquet(spark, path, schemas.LINES)
    return number_in_file_order(read_lines_with_split_start(spark, path), "line_id")


def read_lines_with_split_start(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``split_start`` (the input split's byte offset) and ``line``."""
    meta = col("_metadata.file_path").alias("file_name"), col(
        "_metadata.file_block_start"
    ).alias("split_start")
    return spark.read.text(path).select(*meta, col("value").alias("line"))


def number_in_file_order(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize unshuffled rows from ``read_lines_with_split_start`` and number them from 1 in ``id_column``."""
    # Materialize because the generated ids are consecutive within a split but not stable across scans.
    materialized = materialize(
        df.withColumn("serial", monotonically_increasing_id()), "numbered"
    )
    split_keys = ["file_name", "split_start"]
    splits = materialized.groupBy(*split_keys).agg(
        count("*").alias("n_rows"), F.max("serial").alias("last_serial")
    )
    # This unpartitioned window processes only one row per input split, regardless of the line count.
    running_count = F.sum("n_rows").over(Window.orderBy(*split_keys))
    offsets = materialize(
        splits.select(*split_keys, (running_count - col("last_serial")).alias("shift")),
        "shifts",
    )
    row_number = col("serial") + col("shift")
    return materialized.join(offsets, split_keys).select(
        row_number.alias(id_column), *df.drop("split_start").columns
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each input file without reading its lines."""
    if is_archive(path):
        return read_parquet(spark, path, schemas.LINES).select("file_name").distinct()
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("file_name"))
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files to a new directory."""
    lines.select("line").write.text(path)
