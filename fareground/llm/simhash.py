"""SimHash near-duplicate detection, using the locality-sensitive keys from ``golay`` to find candidates.

Fingerprints are deduplicated before key generation, so any number of exact copies costs one fingerprint.
Fingerprints that share a key are compared within a task, which emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fareground.frames import shuffle_partitions
from fareground.llm import golay
from fareground.llm.batches import bytes_udf, run_starts, split_text_blocks
from fareground.llm.rows import (
    ROW_KEY,
    salted_join_groups,
    apply_dedup_decisions,
    row_key,
    materialize_with_serial,
    summarize_groups,
    text_or_empty,
    with_group_aggregates,
)
from fareground.operators.joins import with_join_hint
from fareground.operators.regions import connected_components
from fareground.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1 << 16

_SEED = 42
# Shuffle on the keys of two segments. A third would multiply the row count again, so it is applied within tasks.
_SHUFFLED_PARTS = 2
_SAMPLED_PER_BLOCK = 64
_ROWS_PER_BATCH = 1 << 17
_NEIGHBOURS = 32


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Return the little-endian SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in split_text_blocks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + block.split()
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8"
        )
        counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _SEED).to_bytes(8, "little")
    return np.packbits(2 * counts > n_shingles, bitorder="little").tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text column as a signed 64-bit integer.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            compute_simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return bytes_udf(lambda: hash_batch, "long")(text)


def _assign_buckets(fingerprints: DataFrame, tables: list[golay.Table]) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for table_index, table in enumerate(tables):
                repeated, keys = golay.extend_keys(
                    values, np.zeros_like(values), table[:_SHUFFLED_PARTS]
                )
                yield pa.record_batch(
                    {
                        "bucket": keys * len(tables) + table_index,
                        "fingerprint": repeated,
                    }
                )

    return fingerprints.mapInArrow(add_keys, "bucket long, fingerprint long")


def _assign_tiles(
    fingerprints: DataFrame, tables: list[golay.Table], block_size: int
) -> DataFrame:
    """Return ``bucket``, ``tile`` and ``fingerprint`` rows where every pair in a bucket shares a bounded-size tile.

    Skewed buckets are detected by sampling and split into blocks, with one tile per pair of blocks.
    Sampling only affects where fingerprints are compared, never whether they are compared.
    """
    step = max(1, block_size // _SAMPLED_PER_BLOCK)
    sample = _assign_buckets(
        fingerprints.filter(pmod(F.hash("fingerprint"), lit(step)) == 0), tables
    )
    sizes = sample.groupBy("bucket").agg(
        ceil(count("*") * step / block_size).alias("n_blocks")
    )
    skewed_buckets = materialize(sizes.filter(col("n_blocks") > 1), "crowded-buckets")
    # Repartition first: each fingerprint expands to dozens of keys, making an input partition too large for one task.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints), "fingerprint"
    )
    bucketed = _assign_buckets(repartitioned, tables).join(
        with_join_hint(skewed_buckets, "broadcast"), "bucket", "left"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    bucketed = bucketed.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    tile = least(block_id, "other") * n_blocks + greatest(block_id, "other")
    return bucketed.select("bucket", tile.alias("tile"), "fingerprint")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into (bucket, tile, fingerprint) arrays without splitting a tile across arrays."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_BATCH:
            last_tile_start = np.argmax(
                (buffer[0] == buffer[0, -1]) & (buffer[1] == buffer[1, -1])
            )
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    yield buffer


def _filter_long_runs(
    threshold: int, values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_lengths = np.diff(run_starts(keys), append=len(keys))
    in_long_run = np.repeat(run_lengths > threshold, run_lengths)
    return values[in_long_run], keys[in_long_run]


class _UnionFind:
    """Union-find over distinct fingerprints with full path compression: each node points directly to its ``root``."""

    def __init__(self, nodes: np.ndarray, max_distance: int):
        self.nodes = nodes
        self.root = np.arange(len(nodes))
        self._max_distance = max_distance

    def sweep(
        self, node_ids: np.ndarray, keys: np.ndarray, rows: np.ndarray, max_offset: int
    ) -> None:
        """Union each of ``rows`` with its near duplicates among the next ``max_offset`` rows with the same key."""
        bits = self.nodes[node_ids].view(np.uint64)
        keys = np.append(keys, -1)
        offset = 1
        while offset <= max_offset and len(
            rows := rows[keys[rows] == keys[rows + offset]]
        ):
            matched = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= self._max_distance
            ]
            self._join(node_ids[matched], node_ids[matched + offset])
            offset += 1

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (self.root[left] != self.root[right]).any():
            roots = self.root[left], self.root[right]
            np.minimum.at(self.root, np.maximum(*roots), np.minimum(*roots))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def find_spanning_edges(
    fingerprints: np.ndarray, keys: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge endpoints of a forest with the same components as the near-duplicate pairs that share a key.

    The first pass compares neighbours in sorted order, which fully covers small buckets and merges most of
    any large near-duplicate cluster. The second pass handles large buckets, skipping comparisons within
    each bucket's largest component so far.
    """
    order = np.argsort(keys)
    fingerprints, keys = _filter_long_runs(1, fingerprints[order], keys[order])
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    forest = _UnionFind(nodes, max_distance)
    node_ids = node_ids[np.lexsort((node_ids, keys))]
    forest.sweep(node_ids, keys, np.arange(len(keys)), _NEIGHBOURS)

    node_ids, keys = _filter_long_runs(_NEIGHBOURS + 1, node_ids, keys)
    node_ids = node_ids[
        np.lexsort(
            (
                forest.root[node_ids],
                np.bincount(forest.root)[forest.root[node_ids]],
                keys,
            )
        )
    ]
    largest_root = forest.root[node_ids[np.searchsorted(keys, keys, "right") - 1]]
    forest.sweep(
        node_ids, keys, np.flatnonzero(forest.root[node_ids] != largest_root), len(keys)
    )
    has_parent = forest.root != np.arange(len(nodes))
    return nodes[has_parent], nodes[forest.root[has_parent]]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``. Pairwise
    comparison is limited to groups of at most about ``2 * block_size`` fingerprints.
    """
    tables = golay.covering_tables(max_distance)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, tiles, values in _rebatch_by_tile(batches):
            tile_ids = np.cumsum(
                (np.diff(buckets, prepend=-1) != 0) | (np.diff(tiles, prepend=-1) != 0)
            )
            candidates = []
            for table_index, table in enumerate(tables):
                in_table = buckets % len(tables) == table_index
                collisions = _filter_long_runs(1, values[in_table], tile_ids[in_table])
                repeated, keys = golay.extend_keys(*collisions, table[_SHUFFLED_PARTS:])
                candidates.append([repeated, keys * len(tables) + table_index])
            yield pa.record_batch(
                list(find_spanning_edges(*np.hstack(candidates), max_distance)),
                ["one", "other"],
            )

    tiled = _assign_tiles(fingerprints, tables, block_size).repartition(
        "bucket", "tile"
    )
    return tiled.sortWithinPartitions("bucket", "tile").mapInArrow(
        find_partition_edges, "one long, other long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``ROW_KEY``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a
    group. Its ``component_id`` is its minimum ``doc_id``, and one row with that ID is marked ``kept``. Null
    IDs sort last, and ties on ID are broken by text hash. Texts with no words have fingerprint 0, which is
    matched like any other.
    """
    hashed = docs.select(
        *row_key(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    rows = materialize_with_serial(hashed, "fingerprints")
    sort_key = struct(isnull("doc_id").alias("no_id"), *ROW_KEY, "serial")
    distinct = materialize(
        summarize_groups(
            rows, ["fingerprint"], first=F.min(sort_key), n_rows=count("*")
        ),
        "distinct",
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, block_size
    )
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    nodes = distinct.join(roots, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    nodes = materialize_with_serial(nodes, "components")
    groups = with_group_aggregates(
        nodes, ["component"], leader=F.min("first"), group_size=F.sum("n_rows")
    )
    return salted_join_groups(rows, groups.drop("serial"), ["fingerprint"]).select(
        *ROW_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "group_size",
        (col("leader.serial") == col("serial")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per group from ``find_near_duplicate_groups``."""
    return apply_dedup_decisions(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )
