"""DataFrame execution helpers for partitioning, caching and evaluation. None of them change the data."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores if it would leave half of them idle.

    Parsing text costs far more than shuffling it. A scan with more than two partitions per core is
    returned without checking for skew, so large inputs are never shuffled here.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = rows.rdd.getNumPartitions()
    if n_partitions > 2 * n_cores:
        return rows
    if n_partitions > n_cores / 2:
        # Check for skew: input splits are byte ranges, but each Parquet row group is read by a single task.
        row_counts = [
            count for _, count in rows.groupBy(spark_partition_id()).count().collect()
        ]
        if max(row_counts, default=0) * n_cores <= 2 * sum(row_counts):
            return rows
    return rows.repartition(n_cores)


def pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute the columns of ``rows``.

    Spark pushes a filter below a projection by inlining the projected expression into each predicate,
    so a line would be parsed once per predicate. Filters on a generator's output are not pushed below it.
    """
    return rows.select(inline(array(F.struct(*rows.columns))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError instead of truncating if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    A Spark job leaves cores idle between stages and while its last tasks finish; concurrent jobs can use them.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
