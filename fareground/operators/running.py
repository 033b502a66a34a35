"""Running totals over tables that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from fareground.scratch import materialize

# Sort keys are unique, so a block of 2 ** 12 consecutive keys contains at most that many rows.
_BLOCK_BITS = 12


def _sum_preceding(
    value_col: str, partition_by: Sequence[str], order_by: str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``value`` over the preceding rows in the same group.

    ``order_by`` must be a unique, non-null 64-bit integer column and may have gaps. The ``within`` columns must
    be non-null. Running totals are computed within blocks of consecutive sort keys, then offset by the total of
    the preceding blocks, so even a group that spans the whole table is spread across all tasks.
    """
    block_keys = [*within, "block"]
    section_keys = [*within, "section"]
    df = df.withColumns(
        {"addend": value, "block": shiftright(col(order_by).cast("long"), _BLOCK_BITS)}
    )
    blocks = df.groupBy(*block_keys).agg(F.sum("addend").alias("total"))
    # There can be as many blocks as rows, so block totals are also summed in two stages, using balanced range
    # partitions (sections). Spark samples the range boundaries, so materialize to keep them stable downstream.
    blocks = materialize(
        blocks.repartitionByRange(*block_keys).withColumn(
            "section", spark_partition_id()
        ),
        "blocks",
    )
    sections = blocks.groupBy(*section_keys).agg(F.sum("total").alias("total"))
    sections = sections.select(
        *section_keys,
        _sum_preceding("total", within, "section").alias("before_section")
    )
    block_offset = col("before_section") + _sum_preceding(
        "total", section_keys, "block"
    )
    offsets = blocks.join(sections, section_keys).select(
        *block_keys, block_offset.alias("before_block")
    )
    running_total = col("before_block") + _sum_preceding("addend", block_keys, order_by)
    return df.join(offsets, block_keys).select(
        *df.drop("addend", "block").columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: str, where: Column | None = None
) -> DataFrame:
    """Add a zero-based row number ordered by ``order_by``. Rows not matching ``where`` are skipped and get null."""
    condition = lit(True) if where is None else where
    numbered = with_exclusive_running_total(
        df, output_col, when(condition, 1).otherwise(0), order_by
    )
    return numbered.withColumn(output_col, when(condition, col(output_col)))
