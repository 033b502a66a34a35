"""Streaming file sources. Files must be added to the input directory atomically and never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fareground.sources.lines import to_lines_with_file_name

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 64 * 1024**3


def _reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories with an explicit schema."""
    return _reader(spark, max_batch_bytes).schema(schema).parquet(input_dir)


def read_line_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream text files from ``input_dir`` and its subdirectories as ``file_name`` and ``line`` columns."""
    return to_lines_with_file_name(_reader(spark, max_batch_bytes).text(input_dir))
