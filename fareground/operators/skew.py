"""Detect skewed join keys and spread them across tasks by salting.

Skew estimates only affect partitioning: a join returns the same rows with any ``Skew``. A hot key that the
sample misses is still split by adaptive query execution once it is large enough to slow the join.
"""

import json
import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fareground.frames import create_local_df, shuffle_partitions

SAMPLE_FRACTION = 0.01

# This many sampled rows suggest hundreds in the full table; lower counts may be sampling noise.
_MIN_SAMPLE_COUNT = 5
_MAX_HOT_KEYS = 100
# Each salt bucket of a hot key holds about a quarter of an average shuffle partition.
_SALTS_PER_PARTITION = 4

_SIDES = ("left", "right")

Salts = Mapping[Hashable, int]


@dataclass(frozen=True)
class Skew:
    """The hot keys on each side of a join, mapped to their number of salt buckets.

    ``has_floods`` is true if any non-null key, hot or not, has hundreds of rows on one side. ``multiplies``
    is true if any key produces more output rows than either input contains (join explosion).
    """

    left: Salts = field(default_factory=dict)
    right: Salts = field(default_factory=dict)
    has_floods: bool = False
    multiplies: bool = False

    @classmethod
    def measure(cls, left: DataFrame, right: DataFrame, key: str) -> "Skew":
        """Estimate skew by sampling the join keys of both sides in one job."""
        return cls.of_samples(
            *[
                side.select(key).sample(SAMPLE_FRACTION, seed=0)
                for side in (left, right)
            ],
            key,
        )

    @classmethod
    def of_samples(cls, left: DataFrame, right: DataFrame, key: str) -> "Skew":
        """Estimate skew from samples containing about ``SAMPLE_FRACTION`` of each side."""
        sampled_keys = left.select(key, lit(True).alias("is_left")).union(
            right.select(key, lit(False))
        )
        key_counts = sampled_keys.rollup(key).agg(
            count_if("is_left").alias("left"),
            count_if(~col("is_left")).alias("right"),
            grouping(key).alias("is_total"),
        )
        max_count = greatest("left", "right")
        join_cost = greatest(max_count, col("left") / SAMPLE_FRACTION * col("right"))
        ranked_keys = key_counts.filter(max_count >= _MIN_SAMPLE_COUNT).orderBy(
            desc("is_total"), join_cost.desc()
        )
        total, *frequent_keys = ranked_keys.take(_MAX_HOT_KEYS + 1) or [None]
        n_buckets = _SALTS_PER_PARTITION * shuffle_partitions(left)
        salts = ({}, {})
        has_join_explosion = False
        for row in frequent_keys:
            salt_counts = [
                (
                    math.ceil(n_buckets * row[side] / total[side])
                    if row[side] >= _MIN_SAMPLE_COUNT
                    else 1
                )
                for side in _SIDES
            ]
            n_pairs = 0 if row[key] is None else row.left * row.right / SAMPLE_FRACTION
            fanout = n_pairs / max(total.left, total.right)
            has_join_explosion |= fanout > 1
            # A key's output is a cross product. Splitting the side with more rows per salt minimises replication.
            while (
                math.prod(salt_counts) < min(fanout, _SALTS_PER_PARTITION) * n_buckets
            ):
                salt_counts[row.right / salt_counts[1] > row.left / salt_counts[0]] += 1
            for side_salts, count in zip(salts, salt_counts):
                if count > 1:
                    side_salts[row[key]] = count
        return cls(
            *salts,
            any(row[key] is not None for row in frequent_keys),
            has_join_explosion,
        )

    def to_json(self) -> str:
        """Serialize to JSON. Keys must be JSON primitives to round-trip through ``from_json``."""
        return json.dumps(
            [
                list(self.left.items()),
                list(self.right.items()),
                self.has_floods,
                self.multiplies,
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> "Skew":
        """Deserialize the output of ``to_json``."""
        left, right, *flags = json.loads(text)
        return cls(dict(left), dict(right), *flags)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, skew: Skew, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join with hot keys salted.

    Rows with a hot key are salted round-robin, so even a run of exact duplicates is spread out. Matching rows
    on the other side are replicated to every salt, so each pair is still joined exactly once. Rows with other
    keys are not replicated. Also supports Parquet streams.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    right = right.filter(isnotnull(key))
    if how == "inner":
        left = left.filter(isnotnull(key))
    # Only inner joins can replicate left rows; in other joins, each replica could be emitted as unmatched.
    salts = {"left_salt": skew.left, "right_salt": skew.right if how == "inner" else {}}
    salts = {
        salt_col: side_salts for salt_col, side_salts in salts.items() if side_salts
    }
    left = _add_salt_columns(left, key, salts, "left_salt")
    right = _add_salt_columns(right, key, salts, "right_salt")
    if skew.multiplies and not left.isStreaming:
        # Spark sizes tasks by input, so a small input with a large fan-out would otherwise run in a single task.
        left = left.repartition(
            _SALTS_PER_PARTITION * shuffle_partitions(left), key, *salts
        )
    return left.join(right, [key, *salts], how).drop(*salts)


def _add_salt_columns(
    df: DataFrame, key: str, salts: Mapping[str, Salts], salt_col: str
) -> DataFrame:
    """Assign ``salt_col`` round-robin and replicate rows across all values of the other side's salt column."""
    if salt_col in salts:
        n_salts = _salt_count(key, salts[salt_col])
        streaming_salts = [
            when(
                col(key) == lit(hot_key),
                lit(salt_values)[pmod(salt_col, lit(len(salt_values))).cast("int")],
            )
            for hot_key, salt_values in (
                _select_partition_salts(df, key, salts, salt_col)
                if df.isStreaming
                else ()
            )
        ]
        df = _with_hot_row_index(df, salt_col, n_salts > 1).withColumn(
            salt_col, coalesce(*streaming_salts, pmod(salt_col, n_salts).cast("int"))
        )
    for other_col in salts.keys() - {salt_col}:
        df = df.withColumn(
            other_col, explode(sequence(lit(0), _salt_count(key, salts[other_col]) - 1))
        )
    return df


def _select_partition_salts(
    df: DataFrame, key: str, salts: Mapping[str, Salts], salt_col: str
) -> list[Row]:
    """For each key that is hot only on this side, select one salt per state partition that its salts hash to.

    A streaming join has a fixed number of partitions, and hash collisions could put most salts in the same one.
    """
    spark = df.sparkSession
    one_sided_keys = set(salts[salt_col]).difference(
        *(salts[other_col] for other_col in salts.keys() - {salt_col})
    )
    schema = f"hot {df.schema[key].dataType.simpleString()}, salt int"
    salted_keys = create_local_df(
        spark,
        [
            (hot_key, salt)
            for hot_key in one_sided_keys
            for salt in range(salts[salt_col][hot_key])
        ],
        schema,
    )
    key_hash = F.hash(
        "hot", *[col("salt") if name == salt_col else lit(0) for name in salts]
    )
    partition_id = pmod(
        key_hash, lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    partition_salts = salted_keys.groupBy("hot", partition_id).agg(
        F.min("salt").alias("salt")
    )
    return (
        partition_salts.groupBy("hot").agg(sort_array(collect_list("salt"))).collect()
    )


def _with_hot_row_index(df: DataFrame, output_col: str, is_hot: Column) -> DataFrame:
    """Add an index that increases across hot-key rows and is stable across task retries."""
    if df.isStreaming:
        return df.withColumn(
            output_col, F.hash("_metadata.file_path") + col("_metadata.row_index")
        )
    # A retried task may read shuffled rows in a different order. After sorting, only identical rows can swap indexes.
    row_hash = when(is_hot, xxhash64(struct(*df.columns).cast("string")))
    return df.sortWithinPartitions(row_hash).withColumn(
        output_col, monotonically_increasing_id() + spark_partition_id()
    )


def _salt_count(key: str, salts: Salts) -> Column:
    n_salts = when(isnull(key), salts.get(None, 1))
    for hot_key, count in salts.items():
        n_salts = n_salts.when(col(key) == lit(hot_key), count)
    return n_salts.otherwise(1)
