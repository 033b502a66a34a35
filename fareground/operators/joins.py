"""Equi-join helpers with control over the join strategy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from fareground.functions.numeric import all_of

JOIN_STRATEGIES = ("auto", "broadcast", "merge")

# Size limits for broadcasting a DataFrame to the executors.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 32 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Scan a flat DataFrame and check its row count and total string bytes against the broadcast limits."""
    string_sizes = [
        F.sum(octet_length(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    n_rows, *n_bytes = df.agg(count("*"), *string_sizes).first()
    return n_rows <= max_rows and sum(filter(None, n_bytes)) <= MAX_BROADCAST_TEXT_BYTES


def with_join_hint(
    side: DataFrame, strategy: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Apply a join strategy hint to the smaller side of a join. The strategy does not affect the result.

    * ``auto``: let Spark choose based on its size statistics.
    * ``broadcast``: measure ``side`` and broadcast it if it is small enough; otherwise fall back to
      a sort-merge join.
    * ``merge``: use a sort-merge join and never broadcast either side. The hint applies only to
      this join, so other queries in the session are not affected.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(
            f"Unknown join strategy {strategy!r}; choose from {JOIN_STRATEGIES}"
        )
    if strategy == "broadcast" and fits_broadcast(side, max_broadcast_rows):
        return broadcast(side)
    return side if strategy == "auto" else side.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe ``inner`` or ``left`` join: null keys match each other, as in ``groupBy``."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    popularity: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table of any size with one or a few rows per key, handling skew.

    The ``popularity`` column holds each key's row count in ``df``. If the table is too large to broadcast,
    only its hot keys are broadcast and rows with other keys are shuffled. This limits skew: each shuffled
    key accounts for at most ``1 / max_broadcast_rows`` of the rows. If the hot keys exceed the broadcast
    byte limit, the frequency threshold is raised until they fit.
    """
    keys = list(keys)
    if fits_broadcast(lookup, max_broadcast_rows):
        return df.join(broadcast(lookup), keys)
    # Fewer than ``max_broadcast_rows`` keys can have a frequency above this threshold.
    threshold = lookup.agg(F.sum(popularity)).first()[0] / max_broadcast_rows
    while not fits_broadcast(
        hot_lookup := lookup.filter(col(popularity) > threshold), max_broadcast_rows
    ):
        threshold *= 4
    cold_lookup = lookup.filter(col(popularity) <= threshold)
    cold_df = df.join(broadcast(hot_lookup.select(*keys)), keys, "left_anti")
    return df.join(broadcast(hot_lookup), keys).unionByName(
        cold_df.join(cold_lookup, keys)
    )
