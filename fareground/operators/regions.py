"""Connected-component labelling of grid cells.

The grid is partitioned into fixed-size tiles that overlap by one row and one column. Each tile labels its local
components (the ``patch`` column) in a single pass. Iterative joins then run only on the much smaller graph of
local components that share a cell.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from fareground.scratch import checkpoint

_COLUMN_STEP = 1 << 32
_SALTS = 1024


def with_region(cells: DataFrame, tile_size: int = 256) -> DataFrame:
    """Add ``region``, the id of each cell's connected component. Cells sharing a side or corner are adjacent.

    ``cells`` must be unique on ``cell_x`` and ``cell_y``. No group exceeds ``(tile_size + 1) ** 2`` rows.
    """
    labelled_cells = checkpoint(_label_tile_components(cells, tile_size))
    home_cells = labelled_cells.filter("is_home")
    halo_cells = labelled_cells.filter(~col("is_home")).select(
        "cell", col("patch").alias("other_patch")
    )
    edges = halo_cells.join(home_cells.select("cell", "patch"), "cell")
    components = connected_components(edges, "patch", "other_patch").withColumnRenamed(
        "node", "patch"
    )
    region = coalesce("component", "patch").alias("region")
    return home_cells.join(components, "patch", "left").select(*cells.columns, region)


def _label_tile_components(cells: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per cell and covering tile, with the minimum ``cell`` of its local component as ``patch``."""

    def tile_index(position: Column) -> Column:
        return floor(position / tile_size)

    def explode_tiles(position: Column) -> Column:
        return explode(sequence(tile_index(position - 1), tile_index(position)))

    # Nested so that it is pickled by value and executors don't need this package installed.
    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell")
        ids = tile["cell"].to_numpy()
        forward_neighbours = ids[:, None] + [
            1,
            _COLUMN_STEP - 1,
            _COLUMN_STEP,
            _COLUMN_STEP + 1,
        ]
        neighbour_idx = np.searchsorted(ids, forward_neighbours).clip(max=len(ids) - 1)
        src, direction = np.nonzero(ids[neighbour_idx] == forward_neighbours)
        dst = neighbour_idx[src, direction]
        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        return tile.append_column("patch", pa.array(ids[root]))

    x = col("cell_x").cast("long")
    y = col("cell_y").cast("long")
    tiled = cells.withColumn("tile_x", explode_tiles(x)).withColumn(
        "tile_y", explode_tiles(y)
    )
    is_home = (col("tile_x") == tile_index(x)) & (col("tile_y") == tile_index(y))
    tiled = tiled.withColumns({"cell": x * _COLUMN_STEP + y, "is_home": is_home})
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in [*tiled.dtypes, ("patch", "bigint")]
    )
    return tiled.groupBy("tile_x", "tile_y").applyInArrow(label_tile, schema)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node. The minimum node itself is omitted.

    Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A path of n nodes takes about log n iterations, and the neighbours of a high-degree node
    are aggregated to their minimum rather than collected.
    """
    edges = checkpoint(_orient_edges(edges, col(src_col), col(dst_col)))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    non_loop_edges = edges.filter(src != dst)
    return non_loop_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    ).distinct()


def with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``least``, the minimum of the node in ``node_col`` ("high" or "low") and its neighbours.

    Edges are salted, and each node's minimum is replicated only to the salts its edges use. This spreads a
    high-degree node's edges across many tasks without replicating the minimum of a node with a single edge.
    """
    salted = edges.withColumn("salt", pmod(F.hash("high", "low"), lit(_SALTS)))
    candidates = salted.select(node_col, col("low").alias("least"), "salt")
    if node_col == "low":
        candidates = candidates.union(edges.select("high", "low", lit(None)))
    nodes = candidates.groupBy(node_col).agg(
        F.min("least").alias("least"), collect_set("salt").alias("salts")
    )
    return salted.join(
        nodes.select(node_col, "least", explode("salts").alias("salt")),
        [node_col, "salt"],
    ).drop("salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_min_neighbour(edges, "low")
        .select("high", col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    src = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _orient_edges(with_min_neighbour(edges, "high"), src, col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
