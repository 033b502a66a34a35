"""Compute grouped percentiles by iterative histogram refinement instead of sorting.

Spark's exact ``percentile`` collects a group's distinct values in one task, and ``percentile_approx``
does not support weights. Here each pass counts the rows into a bounded number of bins per group, which
allows map-side aggregation, and keeps only the *bracket*: the bin containing the target rank. The
next pass splits that bracket into finer bins. A trillion distinct values take about four passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from fareground.operators.joins import lookup_join
from fareground.scratch import materialize

_BINS_PER_BRACKET = 65_536


def grouped_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    weight: str | None = None,
    rank_error: float = 0.0,
    resolution: int = 256,
    count_col: str = "n_trips",
) -> DataFrame:
    """Return each group's size and nearest-rank percentiles.

    Args:
        value_col: A column of finite numbers; rows where it is null are ignored.
        percents: Mapping from output column name to integer percentile, from 1 to 100.
        weight: A column of positive integer frequency weights.
        rank_error: Allowed rank error as a fraction of the group size. Results are exact by
            default and are always values present in the input.
        resolution: Bins per natural log unit in the initial histogram. Integers up to about this value get
            their own bin and need no second pass; a higher resolution increases the shuffle size.
    """
    if not all(1 <= percent <= 100 for percent in percents.values()):
        raise ValueError("Percentages lie between 1 and 100")
    weights = col(weight) if weight else lit(1)
    df = df.select(
        *keys, col(value_col).alias("value"), weights.alias("weight")
    ).dropna(subset="value")
    percentile = _resolve_percentile(rank_error)

    brackets = materialize(
        _initial_brackets(df, keys, sorted(set(percents.values())), resolution),
        "brackets",
    )
    while not (unresolved := brackets.filter(percentile.isNull())).isEmpty():
        resolved = brackets.filter(percentile.isNotNull())
        brackets = materialize(
            resolved.unionByName(_refine_brackets(df, keys, unresolved)), "brackets"
        )

    aggs = [
        F.max(when(col("percent") == percent, percentile)).alias(name)
        for name, percent in percents.items()
    ]
    return brackets.groupBy(*keys).agg(F.max("group_size").alias(count_col), *aggs)


def _resolve_percentile(rank_error: float) -> Column:
    """Return a bracket endpoint within ``rank_error`` of the target rank, or null if neither qualifies."""
    tolerance = col("group_size") * rank_error
    at_lower_bound = (col("low") == col("high")) | (col("rank") - 1 <= tolerance)
    return when(at_lower_bound, col("low")).when(
        col("size") - col("rank") <= tolerance, col("high")
    )


def _histogram(df: DataFrame, keys: Sequence[str], scaled_value: Column) -> DataFrame:
    return df.groupBy(*keys, floor(scaled_value).alias("bin")).agg(
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _count_before_bin(keys: Sequence[str]) -> Column:
    return F.sum("size").over(Window.partitionBy(*keys).orderBy("bin")) - col("size")


def _filter_rank_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the bins that contain ``rank``, and make the rank relative to the start of the bin."""
    ranked_bins = bins.withColumn("rank", col("rank") - col("size_before"))
    brackets = ranked_bins.filter(col("rank").between(1, col("size")))
    return brackets.select(
        *keys, "group_size", "percent", "rank", "size", "low", "high"
    )


def _initial_brackets(
    df: DataFrame, keys: Sequence[str], percents: list[int], resolution: int
) -> DataFrame:
    bins = _histogram(df, keys, signum("value") * log1p(F.abs("value")) * resolution)
    group_size = F.sum("size").over(Window.partitionBy(*keys))
    bins = bins.withColumns(
        {"group_size": group_size, "size_before": _count_before_bin(keys)}
    )
    bins = bins.withColumn("percent", explode(lit(percents)))
    return _filter_rank_bins(
        bins.withColumn("rank", expr("(group_size * percent + 99) div 100")), keys
    )


def _refine_brackets(
    df: DataFrame, keys: Sequence[str], brackets: DataFrame
) -> DataFrame:
    value = col("value")
    low = col("low")
    high = col("high")
    # Wrap the keys in a struct to make the join null-safe, consistent with ``groupBy``.
    join_key = struct(*keys).alias("group")
    joined = lookup_join(
        df.select(join_key, "value", "weight"),
        brackets.select(join_key, "*"),
        ["group"],
        "group_size",
    )
    in_bracket = joined.filter(value.between(low, high))
    bracket_keys = [*keys, "group_size", "percent", "rank"]
    bins = _histogram(
        in_bracket, bracket_keys, (value - low) / (high - low) * _BINS_PER_BRACKET
    )
    return _filter_rank_bins(
        bins.withColumn("size_before", _count_before_bin(bracket_keys)), keys
    )
