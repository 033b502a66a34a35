"""Euclidean nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993).

The index is persisted as a table with one tree per row and is never shuffled again. Queries are broadcast in
blocks of bounded size. Each task maintains a running top-k per query across its trees, which improves
pruning, and emits only those results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from fareground.frames import shuffle_partitions
from fareground.operators.aggregates import top_per_group
from fareground.scratch import materialize, new_scratch_path

# Shards and blocks are sized in vector components, so their memory use is independent of the dimension.
SHARD_COMPONENTS = 1 << 19
BLOCK_COMPONENTS = 1 << 21
LEAF_SIZE = 128

_QUERY_BATCH_SIZE = 2048
_COMPONENTS_PER_BATCH = 1 << 20
# Relative tolerance on bounds, so that floating-point rounding never prunes a tie.
_EPSILON = 1e-9
_NO_NEIGHBOUR_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "query_id long, vec_id long, distance double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return distinct ``vec_id`` and ``embedding`` pairs with a non-null id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        isnotnull("vec_id")
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(is_valid)
        .distinct()
    )


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.square(np.subtract(points, other_points, dtype=np.float64)).sum(axis=-1)
    )


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2


class TopKNeighbours:
    """The running ``k`` nearest neighbours of each query in a batch, ordered by distance and then by id."""

    def __init__(self, query_ids: np.ndarray, points: np.ndarray, k: int):
        self.query_ids = query_ids
        self.points = points.astype(np.float64)
        self.ids = np.full((len(points), k), _NO_NEIGHBOUR_ID)
        self.distances = np.full((len(points), k), np.inf)
        self.n_compared = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Merge candidates into the top-k of ``queries``, prefiltering by matrix product before exact distances."""
        query_points = self.points[queries]
        k = self.ids.shape[1]
        self.n_compared += len(queries) * len(ids)
        squared_norm_sums = (
            np.square(query_points).sum(axis=1)[:, None] + np.square(points).sum(axis=1)
        ) * (1 - _EPSILON)
        is_pruned = squared_norm_sums - 2 * query_points @ points.T > np.square(
            self.distances[queries, -1:]
        )
        rows, columns = np.nonzero(~is_pruned & (self.query_ids[queries, None] != ids))
        batch_size = max(1, _COMPONENTS_PER_BATCH // points.shape[1])
        for start in range(0, len(rows), batch_size):
            query_idx = queries[rows[start : start + batch_size]]
            candidate_idx = columns[start : start + batch_size]
            updated_idx = np.unique(query_idx)
            all_query_idx = np.append(np.repeat(updated_idx, k), query_idx)
            all_ids = np.append(self.ids[updated_idx], ids[candidate_idx])
            distances = np.append(
                self.distances[updated_idx],
                _distances(self.points[query_idx], points[candidate_idx]),
            )
            order = np.lexsort((all_ids, distances, all_query_idx))
            top_k_idx = order[
                np.searchsorted(all_query_idx[order], updated_idx)[:, None]
                + np.arange(k)
            ]
            self.ids[updated_idx], self.distances[updated_idx] = (
                all_ids[top_k_idx],
                distances[top_k_idx],
            )

    def found(self) -> pa.RecordBatch:
        """Return ``query_id``, ``vec_id`` and ``distance`` for each neighbour found, skipping empty slots."""
        queries, ranks = np.nonzero(
            (self.ids != _NO_NEIGHBOUR_ID) | np.isfinite(self.distances)
        )
        columns = [
            self.query_ids[queries],
            self.ids[queries, ranks],
            self.distances[queries, ranks],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "distance"])


@dataclass(frozen=True)
class Tree:
    """An array-backed vantage-point tree.

    Each node is an index range. An internal node stores its vantage point and radius at its first index. The
    first half of the remaining points lies within that radius, and the second half lies at or beyond it.
    """

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    leaf_size: int

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "Tree":
        """Build a tree, splitting by distance rank so that it is balanced even if all points are equal."""
        order = np.argsort(ids, kind="stable")
        radii = np.zeros(len(ids))
        nodes = [(0, len(ids))]
        for low, high in nodes:
            if high - low > leaf_size:
                # Use the point farthest from the parent's vantage point: distances vary most from the boundary.
                vantage = order[high - 1]
                others = order[low : high - 1].copy()
                middle = _split_index(low, high)
                distances = _distances(points[others], points[vantage])
                by_distance = np.argsort(distances, kind="stable")
                order[low], order[low + 1 : high] = vantage, others[by_distance]
                radii[low] = distances[by_distance[middle - low - 1]]
                nodes += [(low + 1, middle), (middle, high)]
        return cls(ids[order], points[order], radii, leaf_size)

    def search(self, top_k: TopKNeighbours, factor: float) -> None:
        """Update ``top_k`` from this tree, pruning with triangle-inequality bounds scaled by ``factor``.

        All queries traverse the tree together. The first pass descends to each query's own leaf to get an
        initial bound, and the second visits the remaining nodes.
        """
        points = self.points.astype(np.float64)

        def visit(
            low: int,
            high: int,
            queries: np.ndarray,
            bound: np.ndarray,
            is_first_pass: bool,
        ) -> None:
            # A negative bound marks the path to the query's own leaf.
            is_active = (
                bound < 0
                if is_first_pass
                else ~(bound * factor > top_k.distances[queries, -1])
            )
            queries = queries[is_active]
            bound = bound[is_active]
            is_leaf = high - low <= self.leaf_size
            node_slice = slice(low, high if is_leaf else low + 1)
            new_queries = queries[(bound < 0) == is_first_pass]
            if len(new_queries):
                top_k.offer(new_queries, self.ids[node_slice], points[node_slice])
            if len(queries) and not is_leaf:
                distance = _distances(top_k.points[queries], points[low])
                radius = self.radii[low]
                far_bound = np.fmax(
                    bound.clip(0),
                    np.abs(distance - radius) - _EPSILON * (distance + radius),
                )
                visit(
                    low + 1,
                    _split_index(low, high),
                    queries,
                    np.where(distance < radius, bound, far_bound),
                    is_first_pass,
                )
                visit(
                    _split_index(low, high),
                    high,
                    queries,
                    np.where(distance < radius, far_bound, bound),
                    is_first_pass,
                )

        n_queries = len(top_k.points)
        for is_first_pass in True, False:
            visit(
                0,
                len(points),
                np.arange(n_queries),
                np.full(n_queries, -1.0),
                is_first_pass,
            )


def _count_partitions(
    vectors: DataFrame, components_per_partition: int, extra_per_vector: int = 0
) -> int:
    total = (
        vectors.agg(F.sum(array_size("embedding") + extra_per_vector)).first()[0] or 0
    )
    return max(1, math.ceil(total / components_per_partition))


def build_index(
    vectors: DataFrame,
    path: str,
    shard_components: int = SHARD_COMPONENTS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Index the vectors that pass ``filter_valid_vectors``, write the trees to a new path and return the table.

    The shard key is a hash that includes the id, so many identical vectors do not skew a single shard.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = Tree.build(
            shard["vec_id"].to_numpy(), _embedding_matrix(shard), leaf_size
        )
        return pa.table(
            {"ids": [tree.ids], "points": [tree.points.ravel()], "radii": [tree.radii]}
        )

    n_shards = max(
        _count_partitions(vectors, shard_components), shuffle_partitions(vectors)
    )
    valid_df = filter_valid_vectors(vectors)
    group_keys = {
        "shard": pmod(xxhash64("vec_id", "embedding"), lit(n_shards)),
        "dimension": size("embedding"),
    }
    schema = f"ids array<long>, points {dict(valid_df.dtypes)['embedding']}, radii array<double>"
    trees = (
        valid_df.withColumns(group_keys)
        .groupBy(*group_keys)
        .applyInArrow(build_tree, schema)
    )
    trees = trees.withColumn("leaf_size", lit(leaf_size))
    # Each row is megabytes in size, and by default the Parquet writer buffers 100 rows before checking page size.
    trees.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return vectors.sparkSession.read.schema(trees.schema).parquet(path)


def _search_block(
    index: DataFrame, broadcast_queries: Broadcast, k: int, factor: float
) -> DataFrame:
    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimensions, top_k_batches = (
            pc.list_value_length(broadcast_queries.value["embedding"]),
            [],
        )
        for dimension in dimensions.unique():
            queries = broadcast_queries.value.filter(pc.equal(dimensions, dimension))
            chunks = (
                queries[start : start + _QUERY_BATCH_SIZE]
                for start in range(0, len(queries), _QUERY_BATCH_SIZE)
            )
            top_k_batches += [
                TopKNeighbours(chunk["vec_id"].to_numpy(), _embedding_matrix(chunk), k)
                for chunk in chunks
            ]
        for batch in batches:
            for row in range(len(batch)):
                ids, points, radii = (
                    batch[name][row].values.to_numpy()
                    for name in ("ids", "points", "radii")
                )
                tree = Tree(
                    ids,
                    points.reshape(len(ids), -1),
                    radii,
                    batch["leaf_size"][row].as_py(),
                )
                for top_k in top_k_batches:
                    if top_k.points.shape[1] == tree.points.shape[1]:
                        tree.search(top_k, factor)
        yield from (top_k.found() for top_k in top_k_batches)

    return index.mapInArrow(search_trees, _RESULT_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and exact ``distance`` for each query's top ``k``.

    The search is exact when ``factor`` is 1. Larger values prune more of each tree, and the distance at each
    rank is then at most ``factor`` times the true one. Ties are broken by the smaller id. Queries must pass
    ``filter_valid_vectors`` or they are dropped. A query never matches its own id or a vector of another
    dimension, and returns fewer rows if there are fewer than ``k`` candidates. Different vectors that share
    an id are treated as one query.
    """
    if factor < 1 or k < 1:
        raise ValueError("factor and k must be at least 1")
    spark = index.sparkSession
    queries = materialize(filter_valid_vectors(queries), "queries")
    n_blocks = _count_partitions(queries, block_components, 2 * k)
    path = new_scratch_path(spark, "neighbours")
    for block_id in range(n_blocks):
        block = queries.filter(
            pmod(xxhash64("vec_id", "embedding"), lit(n_blocks)) == block_id
        ).toArrow()
        broadcast_queries = spark.sparkContext.broadcast(block)
        top_k_df = top_per_group(
            _search_block(index, broadcast_queries, k, factor),
            ["query_id"],
            ["distance", "vec_id"],
            k,
        )
        top_k_df.write.mode("append").parquet(path)
        # The results are written, so no retry needs this broadcast. Free it so executors hold one block at a time.
        broadcast_queries.destroy()
    ranked_df = top_per_group(
        spark.read.schema(_RESULT_SCHEMA).parquet(path),
        ["query_id"],
        ["distance", "vec_id"],
        k,
    )
    return ranked_df.select(
        "query_id", col("place").alias("rank"), "vec_id", "distance"
    )
