"""K-means on coordinates with custom initial centroids, which MLlib's DataFrame API does not support."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    explode,
    lit,
)


class Centroid(NamedTuple):
    """A cluster's centre in degrees and the number of points last assigned to it."""

    lon: float
    lat: float
    n_points: int = 0


def _nearest_centroid_index(lon_col: str, lat_col: str, k: int) -> Column:
    """Return the nearest centroid's index by Euclidean distance in degrees, breaking ties by lowest index."""
    centroids = col("centres")
    deltas = [
        (col(lon_col) - centroids[2 * i], col(lat_col) - centroids[2 * i + 1])
        for i in range(k)
    ]
    squared_distances = array(*[dx * dx + dy * dy for dx, dy in deltas])
    return array_position(squared_distances, array_min(squared_distances)) - 1


def refine_centroids(
    points: DataFrame,
    lon_col: str,
    lat_col: str,
    centroids: Sequence[Centroid],
    n_iterations: int,
) -> list[Centroid]:
    """Run ``n_iterations`` of Lloyd's algorithm, moving each centroid to the mean of its assigned points.

    An empty cluster keeps its previous centroid. Each iteration scans ``points`` once, so the caller
    should cache it, and shuffles one row per centroid and task.
    """
    if not centroids:
        return []
    nearest_index = _nearest_centroid_index(lon_col, lat_col, len(centroids))
    for _ in range(n_iterations):
        # Using explode keeps the centroids out of the generated code, so every iteration reuses one compiled plan.
        coords = explode(
            lit(
                [
                    [
                        coord
                        for centroid in centroids
                        for coord in (centroid.lon, centroid.lat)
                    ]
                ]
            )
        )
        assigned = points.withColumn("centres", coords).withColumn(
            "cluster", nearest_index
        )
        means = (
            assigned.groupBy("cluster")
            .agg(avg(lon_col), avg(lat_col), count("*"))
            .collect()
        )
        updated = {cluster: Centroid(*stats) for cluster, *stats in means}
        centroids = [
            updated.get(cluster, centroid._replace(n_points=0))
            for cluster, centroid in enumerate(centroids)
        ]
    return list(centroids)
