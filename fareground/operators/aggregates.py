"""Grouped aggregations and rankings that reduce each group before the shuffle.

Each operator runs a map-side partial step, so a hot group reaches its final task as a few rows per scan
task rather than as all of its raw rows.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from fareground.functions import ColumnOrName


def grouped_mean(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    means: Mapping[str, str],
    weight: str | None = None,
    count_as: str = "n_trips",
) -> DataFrame:
    """Compute each group's row count and the means of non-null columns.

    ``means`` maps output names to input columns. ``weight`` optionally names a column of frequency weights.
    """
    if weight is None:
        size = count("*")
        averages = [avg(column).alias(name) for name, column in means.items()]
    else:
        size = F.sum(weight)
        averages = [
            (F.sum(col(column) * col(weight)) / size).alias(name)
            for name, column in means.items()
        ]
    return df.groupBy(*keys).agg(size.alias(count_as), *averages)


def grouped_argmax(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the ``by`` values of each group's maximum row. Later columns break ties, and nulls sort lowest."""
    return (
        df.groupBy(*keys).agg(F.max(struct(*by)).alias("best")).select(*keys, "best.*")
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, as a partial step before exact deduplication.

    Streaming ``dropDuplicates`` has no map-side step, so all copies of a heavily duplicated row would
    otherwise be shuffled to one task.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def value_at_first(value: str, order_by: str) -> Column:
    """Return an aggregate expression for the ``value`` of the row with the minimum ``order_by``.

    Unlike ``first``, it does not depend on row order: ties resolve to the smallest non-null value.
    """
    return F.min(struct(order_by, isnull(value), col(value).alias("value")))["value"]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    weight: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``place``.

    With ``weight``, each row counts as that many copies, and each copy gets its own rank.

    Spark limits each group to ``k`` rows per task before the shuffle, but only up to a configured
    threshold. A larger ``k`` would shuffle each whole group to a single task, so it raises ``ValueError``.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"Raise {config_key} to rank {k} rows per group")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    top = df.withColumn("place", row_number().over(window)).filter(col("place") <= k)
    if weight is None:
        return top
    # Only the first k rows can rank within the top k, so only those are exploded.
    top = top.withColumn(
        "last_place", F.sum(weight).over(Window.partitionBy(*keys).orderBy("place"))
    )
    first_rank = col("last_place") - col(weight) + 1
    ranks = sequence(first_rank, least("last_place", lit(k))).cast("array<int>")
    return (
        top.filter(first_rank <= k)
        .withColumn("place", explode(ranks))
        .drop("last_place")
    )


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1 in ``place``.

    Each task keeps only its local top ``n``, so there is no global sort and the window covers only ``n`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )
