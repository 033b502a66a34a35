"""Helpers for document row keys, group aggregates and applying deduplication decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from fareground.operators.joins import join_null_safe, with_join_hint
from fareground.scratch import materialize

# Ids can be null or duplicated, so the row key combines the id with a hash of the text.
ROW_KEY = ("doc_id", "text_hash")

_SALTS = 4096
_SALT_RUN_BITS = 8


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text`` for each row."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def sample_by_hash(df: DataFrame, hash_col: Column, n: int) -> DataFrame:
    """Sample up to ``n`` rows for model fitting, ordered by ``hash_col`` to be reproducible on any cluster."""
    # Downsample first so that not every task has to emit its own top ``n`` rows.
    step = max(1, df.count() // (2 * n))
    return df.filter(pmod(hash_col, lit(step)) == 0).orderBy(hash_col).limit(n)


def materialize_with_serial(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``serial`` column and materialize the result so that retries cannot change it."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()), name)


def _salt() -> Column:
    return pmod(F.hash(shiftright("serial", _SALT_RUN_BITS)), lit(_SALTS))


def summarize_groups(
    numbered_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and collect the row ``salts`` for each group of a ``materialize_with_serial`` table."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return numbered_df.groupBy(*keys).agg(
        *agg_exprs, collect_set(_salt()).alias("salts")
    )


def salted_join_groups(
    numbered_df: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's summary from ``summarize_groups``. Join keys must not be null.

    Runs of consecutive rows share a salt, and each summary is replicated only for the salts its rows use. This
    spreads a skewed group across many tasks without replicating small groups.
    """
    salted_groups = groups.withColumn("salt", explode("salts")).drop("salts")
    return (
        numbered_df.withColumn("salt", _salt())
        .join(salted_groups, [*keys, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    numbered_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    return salted_join_groups(
        numbered_df, summarize_groups(numbered_df, keys, **aggregates), keys
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by each row's ``ROW_KEY`` and ``kept`` flag in ``decisions``, keeping duplicate rows once.

    Only dropped or duplicated keys are joined to the documents. If they fit in a broadcast, no text is shuffled.
    """
    per_key_df = decisions.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    overrides_df = materialize(
        per_key_df.filter(~col("kept") | (col("n_rows") > 1)).drop("n_rows"),
        "exceptions",
    )
    keyed_df = docs.select(struct("*").alias("row"), *row_key())
    joined_df = join_null_safe(
        keyed_df, with_join_hint(overrides_df, "broadcast"), ROW_KEY, "left"
    )
    retained_df = joined_df.filter(col("kept").isNull())
    if not overrides_df.filter("kept").isEmpty():
        retained_df = retained_df.union(
            joined_df.filter("kept").dropDuplicates(list(ROW_KEY))
        )
    return retained_df.select("row.*")
