"""Geospatial trip analysis: routes, grid cells, clusters and hotspots.

A point's grid cell is ``floor(coordinate * cells_per_degree)`` for its longitude and latitude.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from fareground.frames import cached, create_local_df
from fareground.functions import geo
from fareground.operators import trips as ops
from fareground.operators.aggregates import grouped_mean, top_per_group
from fareground.operators.joins import lookup_join
from fareground.operators.kmeans import Centroid, refine_centroids
from fareground.operators.percentiles import grouped_percentiles
from fareground.operators.regions import with_region
from fareground.sources.tables import read_table

# Inclusive bounding box of the metro area. Pickups outside it are treated as GPS errors.
CITY_LONGITUDES = (-75.0, -73.0)
CITY_LATITUDES = (40.0, 42.0)


def _load_pickups(
    spark: SparkSession, data_dir: str, cells_per_degree: int = ops.CELLS_PER_DEGREE
) -> DataFrame:
    return ops.with_pickup_cell(
        ops.located(read_table(spark, data_dir, "trips")), cells_per_degree
    )


def top_routes_per_hour(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` routes between grid cells by trip count for each hour of the day."""
    trips = ops.filter_with_position_and_start(read_table(spark, data_dir, "trips"))
    trips = trips.filter(
        geo.is_valid_coordinate(*ops.PICKUP) & geo.is_valid_coordinate(*ops.DROPOFF)
    )
    route_keys = ["from_x", "from_y", "to_x", "to_y"]
    cells = {
        name: geo.grid_cell(coord, ops.CELLS_PER_DEGREE)
        for name, coord in zip(route_keys, ops.COORDINATES)
    }
    trips = ops.with_hour(ops.with_distance(trips)).withColumns(cells)
    routes = grouped_mean(
        trips, ["hour_of_day", *route_keys], {"avg_km": "distance_km"}
    )
    top_routes = top_per_group(
        routes, ["hour_of_day"], [desc("n_trips"), *route_keys], k
    )
    return top_routes.select("hour_of_day", "place", *route_keys, "n_trips", "avg_km")


def pickup_cell_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup counts and exact p50, p90 and p99 trip durations per grid cell, even for skewed cells."""
    trips = ops.with_duration(_load_pickups(spark, data_dir))
    trips = trips.filter(
        geo.is_valid_coordinate(*ops.DROPOFF) & (col("duration_s") > 0)
    )
    percentiles = {"p50_s": 50, "p90_s": 90, "p99_s": 99}
    # At this resolution every second up to four hours has its own bin, so one pass usually suffices.
    return grouped_percentiles(
        trips, ["cell_x", "cell_y"], "duration_s", percentiles, resolution=16_384
    )


def distance_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10.0, min_trips: int = 10
) -> DataFrame:
    """Find likely GPS errors: trips exceeding ``factor`` times the median distance for their pickup cell.

    Cells with fewer than ``min_trips`` trips are skipped because their median is unreliable.
    """
    trips = ops.with_distance(_load_pickups(spark, data_dir))
    cell_keys = ["cell_x", "cell_y"]
    medians = grouped_percentiles(trips, cell_keys, "distance_km", {"median_km": 50})
    joined = lookup_join(
        trips,
        medians.filter(col("n_trips") >= min_trips),
        cell_keys,
        popularity="n_trips",
    )
    outliers = joined.filter(col("distance_km") > factor * col("median_km"))
    return outliers.select("id", "start_ts", *cell_keys, "distance_km", "median_km")


def pickup_clusters(
    spark: SparkSession, data_dir: str, k: int = 8, steps: int = 10
) -> DataFrame:
    """Find ``k`` pickup clusters with k-means, revealing demand hubs that a single centroid would hide.

    Centroids are initialized from the mean positions of the busiest cells, so no random seed is needed.
    """
    in_city = col("lon_start").between(*CITY_LONGITUDES) & col("lat_start").between(
        *CITY_LATITUDES
    )
    trips = ops.located(read_table(spark, data_dir, "trips"))
    with cached(trips.filter(in_city).select(*ops.PICKUP)) as points:
        cells = ops.pickup_centroids(ops.with_pickup_cell(points), ["cell_x", "cell_y"])
        top_cells = cells.orderBy(desc("n_trips"), "cell_x", "cell_y").take(k)
        initial_centroids = [Centroid(cell.avg_lon, cell.avg_lat) for cell in top_cells]
        centroids = refine_centroids(points, *ops.PICKUP, initial_centroids, steps)
    rows = [
        (index, centroid.lat, centroid.lon, centroid.n_points)
        for index, centroid in enumerate(centroids)
    ]
    return create_local_df(
        spark,
        rows,
        "cluster_no int, center_lat double, center_lon double, n_trips bigint",
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 1000, min_trips: int = 5
) -> DataFrame:
    """Find connected regions of cells with at least ``min_trips`` pickups each, keyed by their minimum cell."""
    cells = ops.pickup_centroids(
        _load_pickups(spark, data_dir, cells_per_degree), ["cell_x", "cell_y"]
    )
    n_trips = col("n_trips")
    regions = (
        with_region(cells.filter(n_trips >= min_trips))
        .groupBy("region")
        .agg(
            F.min(struct("cell_x", "cell_y")).alias("least"),
            count("*").alias("n_cells"),
            F.sum(n_trips).alias("n_trips"),
            *[
                (F.sum(col(name) * n_trips) / F.sum(n_trips)).alias(name)
                for name in ("avg_lat", "avg_lon")
            ],
        )
    )
    return regions.select("least.*", "n_cells", "n_trips", "avg_lat", "avg_lon")
