"""Tests for tree-based nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fareground.frames import create_local_df
from fareground.llm import jobs
from fareground.llm.neighbours import TopKNeighbours, Tree, build_index, search_index
from tests.llm.corpora import read_rows
from tests.support import assert_same_rows


def reference_knn(queries, vectors, k):
    for query_id, query in queries:
        candidates = (
            row for row in vectors if row[0] != query_id and len(row[1]) == len(query)
        )
        nearest = sorted(
            (math.sqrt(sum((a - b) ** 2 for a, b in zip(query, vec))), vec_id)
            for vec_id, vec in candidates
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        )


def test_search_has_high_recall_on_sample_data(spark, sample_dir):
    vectors = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = {
        row[::2]: row[3]
        for row in reference_knn(
            [row for row in vectors if row[0] % 100 == 0], vectors, 10
        )
    }
    actual = jobs.nearest_embeddings(spark, sample_dir).collect()
    hits = [
        row
        for row in actual
        if expected.get(row[::2]) == pytest.approx(row.score, rel=1e-12)
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)


def test_factor_one_is_exact_with_ties_duplicates_and_invalid_vectors(spark, tmp_path):
    grid = np.random.default_rng(6).integers(1, 7, (600, 3)).astype(float).tolist()
    valid_rows = list(
        enumerate(grid + [[2.0, 2.0, 2.0]] * 300 + [[1.0, 2.0], [3.0, 2.0], [5.0]])
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        *enumerate(invalid_vectors, 1000),
        (None, [1.0, 1.0, 1.0]),
    ]
    vectors = create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).withColumn("shard", lit("clash"))
    index = build_index(
        vectors, str(tmp_path / "index"), shard_components=600, leaf_size=4
    )
    actual_df = search_index(
        index,
        vectors.filter("vec_id % 10 = 0 OR vec_id > 900"),
        7,
        block_components=1000,
    )
    queries = [row for row in valid_rows if row[0] % 10 == 0 or row[0] > 900]
    assert_same_rows(actual_df.collect(), reference_knn(queries, valid_rows, 7))


def test_query_block_is_released_before_next_broadcast(spark, tmp_path, monkeypatch):
    def spy_broadcast(block):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        broadcasts.append(original_broadcast(block))
        return broadcasts[-1]

    rows = [(n, [n + 1.0, 1.0]) for n in range(8)]
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    vectors = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    index = build_index(vectors, str(tmp_path / "index"))
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    assert_same_rows(
        search_index(index, vectors, 1, block_components=16).collect(),
        reference_knn(rows, rows, 1),
    )
    assert len(broadcasts) == 2


def test_larger_approximation_factor_reduces_comparisons_within_error_bound():
    points = np.random.default_rng(7).normal(size=(8000, 6))
    tree = Tree.build(np.arange(8000), points, leaf_size=16)
    searches = []
    for factor in 1.0, 1.5:
        searches.append(TopKNeighbours(np.arange(100), points[:100], 10))
        tree.search(searches[-1], factor)
    exact, approximate = searches
    assert approximate.n_compared < 0.7 * exact.n_compared < 0.7 * 100 * 8000 / 3
    assert (approximate.distances <= 1.5 * exact.distances).all()
    assert (
        np.mean(
            [len(np.intersect1d(*pair)) for pair in zip(exact.ids, approximate.ids)]
        )
        >= 9
    )
