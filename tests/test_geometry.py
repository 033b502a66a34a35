"""Test geometric medians, ride sharing, clusters and hotspots against brute-force references."""

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from fareground.frames import create_local_df
from fareground.operators.geomedian import geometric_medians
from fareground.operators.kmeans import Centroid, refine_centroids
from fareground.operators.regions import connected_components, with_region
from fareground.operators.ride_sharing import find_nearest_partners, split_skewed_blocks
from fareground.plans import centroids, common_sql, demand, demand_sql, places
from fareground.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query,
    trip,
    write_tables,
)

ALL_TABLES = ["sample_dir", "awkward_dir", "empty_dir"]


def load_pickup_points(data_dir, condition="true"):
    sql = f"SELECT lon_start, lat_start FROM trips WHERE {common_sql.HAS_POSITION} AND {condition}"
    return np.array(query(data_dir, sql)[0]).reshape(-1, 2)


def mean_haversine_km(points, lon, lat):
    lons, lats = np.radians(points).T
    lon, lat = np.radians([lon, lat])
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lats) * np.cos(lat) * np.sin((lons - lon) / 2) ** 2
    )
    return float(np.mean(2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))))


def find_min_mean_distance_km(points):
    """Minimize the mean distance by pattern search with shrinking steps, starting from the best input point."""
    best = min(
        np.unique(points, axis=0), key=lambda point: mean_haversine_km(points, *point)
    )
    directions = [
        np.array([np.cos(angle), np.sin(angle)]) for angle in np.arange(24) * np.pi / 12
    ]
    for step in np.repeat(0.1 / 2.0 ** np.arange(20), 3):
        best = min(
            [best, *(best + step * d for d in directions)],
            key=lambda point: mean_haversine_km(points, *point),
        )
    return mean_haversine_km(points, *best)


def assert_is_geometric_median(points, n_points, lat, lon, mean_distance_km):
    assert n_points == len(points)
    assert mean_distance_km == pytest.approx(
        mean_haversine_km(points, lon, lat), rel=1e-7, abs=1e-9
    )
    assert mean_distance_km <= find_min_mean_distance_km(points) * 1.0001 + 1e-9


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_hourly_medians_match_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hours, _ = query(
        data_dir,
        f"SELECT DISTINCT hour(start_ts) FROM {common_sql.TRIP_METRICS} WHERE start_ts NOT NULL",
    )
    medians = centroids.hourly_median_point(spark, data_dir).collect()
    assert sorted(row[:1] for row in medians) == sorted(hours)
    for hour, *median in medians:
        assert_is_geometric_median(
            load_pickup_points(data_dir, f"hour(start_ts) = {hour}"), *median
        )


def test_geometric_medians_handle_edge_cases(spark):
    rng = np.random.default_rng(4)
    cluster = rng.normal([-73.98, 40.75], 0.02, (200, 2)).tolist()
    taxi_stand = [-73.78, 40.64]
    shapes = {
        "one point": [taxi_stand],
        "copies": [taxi_stand] * 5,
        "two points": [taxi_stand, cluster[0]],
        "on the stand": cluster + [taxi_stand] * 201,
        "barely on the stand": cluster + [taxi_stand] * 199,
        "barely off the stand": cluster + [taxi_stand] * 198,
        "stand in the middle": cluster + [[-73.981, 40.751]] * 30,
        "a line": [[-74.0, 40 + step**2 / 1000] for step in range(21)],
        "far faults": cluster
        + [[40.75, -73.98], [106.02, -40.75], [-73.9, 407.5]] * 20,
        "opposite points": [[10.0, 20.0], [-170.0, -20.0], [-170.0, -20.0]],
        "date line": [[179.9, 1.0], [-179.9, 1.1], [179.95, 1.3]],
        "pole": [[lon, 89.9] for lon in (1.0, 121.0, -119.0)],
    }
    rows = [(name, *point) for name, points in shapes.items() for point in points]
    df = create_local_df(spark, rows, "shape string, lon double, lat double")
    medians = geometric_medians(df, "shape", "lon", "lat", max_passes=30).collect()
    assert len(medians) == len(shapes)
    for name, *median in medians:
        assert_is_geometric_median(np.array(shapes[name]), *median)


def test_geometric_medians_find_global_minimum_for_worldwide_points(spark):
    rng = np.random.default_rng(5)
    groups = [
        np.array([(109, 19), (-26, 28), (-134, -35), (-162, -59), (-152, 57)], float)
    ]
    groups += [
        rng.uniform([-180, -70], [180, 70], (n_points, 2))
        for n_points in (3, 4, 6, 9, 30)
    ]
    rows = [
        (group_id, *point) for group_id, points in enumerate(groups) for point in points
    ]
    df = create_local_df(spark, rows, "key int, lon double, lat double")
    grid = list(itertools.product(range(-180, 180, 2), range(-89, 90, 2)))
    for group_id, *median in geometric_medians(df, "key", "lon", "lat").collect():
        assert_is_geometric_median(groups[group_id], *median)
        assert median[-1] <= 1.0001 * min(
            mean_haversine_km(groups[group_id], *point) for point in grid
        )
    with pytest.raises(RuntimeError, match="had not settled"):
        geometric_medians(df, "key", "lon", "lat", max_passes=2)


@pytest.fixture
def rides_dir(tmp_path):
    """Write trips from the date line to the North Pole, about half of which share one hot id."""
    rng = random.Random(7)
    trips = []
    for _ in range(600):
        pickup = (
            rng.choice([-1, 1]) * rng.uniform(179.99, 180),
            rng.uniform(-0.01, 0.01),
        )
        dropoff = (rng.uniform(-180, 180), rng.uniform(89.99, 90))
        start = datetime(2015, 3, 8) + timedelta(seconds=100 * rng.randrange(120))
        trips.append(
            trip(
                rng.choice(["hot", str(rng.randrange(99))]), start, 60, pickup, dropoff
            )
        )
    return write_tables(tmp_path, trips=trips + trips[:9])


def test_shareable_trips_match_sql_across_date_line_and_pole(spark, rides_dir):
    assert_matches_sql(
        demand.shareable_trips(spark, rides_dir),
        rides_dir,
        demand_sql.RIDE_SHARING_PARTNERS,
    )


def test_splitting_skewed_blocks_preserves_nearest_partners(spark, rides_dir):
    partners_df = find_nearest_partners(
        read_table(spark, rides_dir, "trips"), 0.5, 600, part_size=10
    )
    assert_matches_sql(partners_df, rides_dir, demand_sql.RIDE_SHARING_PARTNERS)


def test_skewed_block_splits_into_small_tiles_covering_all_pairs(spark):
    df = spark.range(900).selectExpr("id AS serial", "if(id < 300, 0, id) AS block")
    tiled_df, n_copies = split_skewed_blocks(df, part_size=30)
    tiles = defaultdict(list)
    for row_id, block in sorted(tiled_df.collect()):
        tiles[block].append(row_id)
    assert (
        sum(map(len, tiles.values())) == 900 + n_copies
        and max(map(len, tiles.values())) < 90
    )
    candidate_pairs = {
        pair for tile in tiles.values() for pair in itertools.combinations(tile, 2)
    }
    assert candidate_pairs == set(itertools.combinations(range(300), 2))


def group_by_cell(points, cells_per_degree):
    cells = defaultdict(list)
    for point in points:
        cells[tuple(np.floor(point * cells_per_degree).astype(int).tolist())].append(
            point
        )
    return cells


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_pickup_clusters_match_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = load_pickup_points(
        data_dir, "lon_start BETWEEN -75 AND -73 AND lat_start BETWEEN 40 AND 42"
    )
    cells = group_by_cell(points, 100)
    centres = [
        np.mean(cells[cell], axis=0)
        for cell in sorted(cells, key=lambda c: (-len(cells[c]), c))[:8]
    ]
    clusters = []
    for _ in range(10 if centres else 0):
        assignments = np.argmin(
            [((points - centre) ** 2).sum(axis=1) for centre in centres], axis=0
        )
        clusters = [
            points[assignments == cluster_id] for cluster_id in range(len(centres))
        ]
        centres = [
            cluster.mean(axis=0) if len(cluster) else centre
            for cluster, centre in zip(clusters, centres)
        ]
    expected = [
        (cluster_id, lat, lon, len(clusters[cluster_id]))
        for cluster_id, (lon, lat) in enumerate(centres)
    ]
    assert_same_rows(places.pickup_clusters(spark, data_dir).collect(), expected)


def test_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_centroid(spark):
    points_df = create_local_df(spark, [(1.0, 0.0)], "lon double, lat double")
    seeds = [Centroid(0.0, 0.0), Centroid(2.0, 0.0)]
    assert refine_centroids(points_df, "lon", "lat", seeds, 3) == [
        Centroid(1.0, 0.0, 1),
        Centroid(2.0, 0.0, 0),
    ]


def find_connected_regions(cells):
    """Flood-fill the cells into 8-connected regions and return each as a sorted list."""
    unvisited, regions = set(cells), []
    while unvisited:
        region = [unvisited.pop()]
        for x, y in region:
            neighbours = unvisited & set(
                itertools.product(range(x - 1, x + 2), range(y - 1, y + 2))
            )
            unvisited -= neighbours
            region.extend(neighbours)
        regions.append(sorted(region))
    return sorted(regions)


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_hotspots_match_flood_fill(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cells = group_by_cell(
        load_pickup_points(data_dir, "abs(lon_start) <= 180 AND abs(lat_start) <= 90"),
        1000,
    )
    expected = []
    for region in find_connected_regions(
        cell for cell, points in cells.items() if len(points) >= 5
    ):
        points = np.concatenate([cells[cell] for cell in region])
        expected.append(
            (*region[0], len(region), len(points), *points.mean(axis=0)[::-1])
        )
    assert_same_rows(places.hotspot_regions(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("tile_size", [4, 256])
def test_regions_merge_across_tile_edges_and_corners(spark, tile_size):
    rng = random.Random(5)
    random_cells = {
        (x, y) for x in range(-20, 20) for y in range(-20, 20) if rng.random() < 0.38
    }
    diagonal_cells = {
        (100 + step, sign * (step + 1)) for step in range(300) for sign in (1, -1)
    }
    cells_df = create_local_df(
        spark, random_cells | diagonal_cells, "cell_x int, cell_y int"
    )
    cells_by_region = defaultdict(list)
    for x, y, region in with_region(cells_df, tile_size).collect():
        cells_by_region[region].append((x, y))
    assert sorted(map(sorted, cells_by_region.values())) == find_connected_regions(
        random_cells | diagonal_cells
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(6).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (7777, 7777),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert_same_rows(components_df.collect(), expected)
