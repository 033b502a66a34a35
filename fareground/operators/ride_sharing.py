"""Match each trip to the trip closest in time that has a nearby pickup and drop-off.

Positions are bucketed on a 3D grid, which avoids special cases at the poles and the date line, and start times
into intervals. The blocking key (``block``) combines the pickup cell, drop-off cell and time bucket. Each trip is
a query in its home block and is replicated as a candidate to every block within the search radius. Within a
block, a vectorised scan moves outwards in time and stops at each query's first match, which avoids enumerating
all pairs on a busy route. Duplicate rows are queried once. Skewed blocks are split into tiles of bounded size,
and each trip keeps its best match across tiles.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fareground.frames import shuffle_partitions
from fareground.functions import clock, geo
from fareground.functions.numeric import all_of
from fareground.operators.joins import with_join_hint
from fareground.operators.trips import COORDINATES, DROPOFF, PICKUP
from fareground.scratch import materialize

PART_SIZE = 250_000

_COORDINATE_COLUMNS = ("x1", "y1", "z1", "x2", "y2", "z2")
# Block width in search radii along each of the seven axes. At this size, a trip lands in about four blocks.
_BLOCK_SIZE_IN_RADII = 9
_TRIPS_PER_SHARD = 50_000
_MAX_EXPLODE_SIZE = 10_000


def find_nearest_partners(
    trips: DataFrame, max_km: float, max_gap_s: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return ``id``, ``start_ts``, ``partner_id`` and ``gap_s`` for each trip.

    Every trip must have an id, a start time and coordinates. A partner must have a different id, and ties on the
    time gap go to the smallest id. ``partner_id`` and ``gap_s`` are null for unmatched trips.
    At most about ``2 * part_size`` trips from one block are searched together.
    """
    max_chord = 2 * math.sin(max_km / geo.EARTH_RADIUS_KM / 2)

    # Nested so that it is pickled by value and executors don't need this package installed.
    def search_shard(shard: pa.Table) -> pa.Table:
        unique_ids = shard["id"].unique().sort()
        id_codes = pc.index_in(shard["id"], unique_ids).to_numpy()
        blocks = shard["block"].to_numpy()
        times = shard["second"].to_numpy()
        points = np.column_stack([shard[axis] for axis in _COORDINATE_COLUMNS]).reshape(
            -1, 2, 3
        )
        queries = np.flatnonzero(shard["is_home"])
        no_match = (max_gap_s + 1) * len(unique_ids)
        best_rank = np.full(len(shard), no_match)
        for direction in 1, -1:
            order = np.lexsort((id_codes, direction * times, blocks))
            is_new_time_group = np.append(
                True, (np.diff(blocks[order]) != 0) | (np.diff(times[order]) != 0)
            )
            time_group_start = np.maximum.accumulate(
                is_new_time_group * np.arange(len(order))
            )
            id_changes = np.append(
                np.flatnonzero(np.diff(id_codes[order])) + 1, len(order)
            )
            active = queries
            cursor = time_group_start[np.argsort(order)[queries]]
            while len(active):
                candidates = order[cursor]
                is_same_id = id_codes[order[cursor]] == id_codes[active]
                rank = (
                    np.abs(times[candidates] - times[active]).clip(max=max_gap_s + 1)
                    * len(unique_ids)
                    + id_codes[candidates]
                )
                can_improve = (blocks[candidates] == blocks[active]) & (
                    rank < best_rank[active]
                )
                is_near = (
                    np.linalg.norm(points[candidates] - points[active], axis=2)
                    <= max_chord
                ).all(axis=1)
                is_match = can_improve & is_near & ~is_same_id
                best_rank[active[is_match]] = rank[is_match]
                cursor = np.where(
                    is_same_id,
                    id_changes[np.searchsorted(id_changes, cursor, "right")],
                    cursor + 1,
                )
                still_active = can_improve & ~is_match & (cursor < len(order))
                active = active[still_active]
                cursor = cursor[still_active]
        gaps, partner_codes = (
            pa.array(values, mask=best_rank[queries] == no_match)
            for values in np.divmod(best_rank[queries], len(unique_ids))
        )
        query_rows = shard.select(["serial", "id", "start_ts", "n_rows"]).take(queries)
        return query_rows.append_column(
            "partner_id", unique_ids.take(partner_codes)
        ).append_column("gap_s", gaps)

    deduped = trips.groupBy("id", "start_ts", *COORDINATES).agg(
        count("*").alias("n_rows")
    )
    vector_cols = dict(
        zip(
            _COORDINATE_COLUMNS, [*geo.unit_vector(*PICKUP), *geo.unit_vector(*DROPOFF)]
        )
    )
    epoch_seconds = clock.seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), "start_ts"
    )
    deduped = deduped.withColumns(
        {
            **vector_cols,
            "second": epoch_seconds,
            "serial": monotonically_increasing_id(),
        }
    )
    deduped = materialize(deduped.drop(*COORDINATES), "distinct-trips")
    replicated = _replicate_to_nearby_blocks(
        deduped,
        dict.fromkeys(_COORDINATE_COLUMNS, max_chord) | {"second": max(max_gap_s, 1)},
    )
    tiled, n_copies = split_skewed_blocks(replicated, part_size)
    n_shards = max(
        shuffle_partitions(trips),
        math.ceil((deduped.count() + n_copies) / _TRIPS_PER_SHARD),
    )
    shards = tiled.withColumn("shard", pmod("block", lit(n_shards))).groupBy("shard")
    schema = "serial long, id string, start_ts timestamp_ntz, n_rows long, partner_id string, gap_s long"
    matches = shards.applyInArrow(search_shard, schema)
    return _replicate_rows(
        (_select_best_matches(matches) if n_copies else matches).drop("serial"),
        "n_rows",
    )


def split_skewed_blocks(df: DataFrame, part_size: int) -> tuple[DataFrame, int]:
    """Split each ``block`` larger than ``part_size`` into tiles. Return the result and the number of rows added.

    The rows of an oversized block are hash-partitioned by ``serial``, and each pair of parts forms a tile, so
    any two rows from the block still share a tile.
    """
    block_sizes = (
        df.groupBy("block")
        .count()
        .withColumn("n_parts", ceil(col("count") / part_size))
    )
    skewed_blocks = materialize(
        block_sizes.filter(col("n_parts") > 1), "crowded-blocks"
    )
    n_copies = skewed_blocks.agg(F.sum(col("count") * (col("n_parts") - 1))).first()[0]
    if not n_copies:
        return df, 0
    n_parts = coalesce("n_parts", lit(1))
    part_id = pmod(xxhash64("serial"), n_parts)
    replicated = df.join(
        with_join_hint(skewed_blocks.drop("count"), "broadcast"), "block", "left"
    )
    replicated = replicated.withColumn("other", explode(sequence(lit(0), n_parts - 1)))
    tile_id = xxhash64("block", least(part_id, "other"), greatest(part_id, "other"))
    return replicated.withColumn("block", tile_id).select(*df.columns), n_copies


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep each trip's match with the smallest time gap, breaking ties by the smallest ``partner_id``."""
    best_match = F.min(when(isnotnull("gap_s"), struct("gap_s", "partner_id"))).alias(
        "best"
    )
    trip_cols = matches.drop("partner_id", "gap_s").columns
    return (
        matches.groupBy(*trip_cols)
        .agg(best_match)
        .select(*trip_cols, "best.partner_id", "best.gap_s")
    )


def _replicate_to_nearby_blocks(trips: DataFrame, radii: dict[str, float]) -> DataFrame:
    """Replicate each trip to every ``block`` within the search radii, flagging its own block with ``is_home``."""
    replicated, home_conditions = trips, []
    for axis, radius in radii.items():
        low, home, high = (
            floor((col(axis) / radius + offset) / _BLOCK_SIZE_IN_RADII)
            for offset in (-1.001, 0, 1.001)
        )
        replicated = replicated.withColumn(
            f"block_{axis}", explode(sequence(low, high))
        )
        home_conditions.append(col(f"block_{axis}") == home)
    block = xxhash64(*[f"block_{axis}" for axis in radii])
    return replicated.select(
        *trips.columns, block.alias("block"), all_of(home_conditions).alias("is_home")
    )


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, exploding in two steps to bound array size."""
    chunks = df.withColumn(
        "left", explode(sequence(count_col, lit(1), lit(-_MAX_EXPLODE_SIZE)))
    )
    copy_index = explode(sequence(lit(1), least("left", lit(_MAX_EXPLODE_SIZE))))
    return chunks.withColumn("copy", copy_index).drop(count_col, "left", "copy")
