"""Compute the spherical geometric median: the point that minimises the mean great-circle distance.

On a sphere this objective can have several local minima, so it is minimised by branch and bound. The search
region is divided into squares. Each pass scans the points once and computes, per square, the mean distance
at its centre and a lower bound over the whole square. Squares that cannot improve on the best centre so far
are pruned and the rest are split into quadrants. Only a few aggregates per square are collected to the driver.
"""

import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, broadcast, count, expr, isnotnull

from fareground.frames import cached, collect_bounded, create_local_df
from fareground.functions.geo import EARTH_RADIUS_KM, unit_vector

MAX_GROUPS = 20_000

# Maximum number of squares broadcast per scan; larger sets are processed in batches.
_SQUARES_PER_SCAN = 100_000

_AXES = ("x", "y", "z")
_DIRECTIONS = ("up", "east", "north")
# Angles below this (a few micrometres on the ground) are treated as floating-point error.
_COINCIDENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Square:
    """A square, in radians, in the azimuthal equidistant projection at ``origin``, which never shortens distances."""

    group: Hashable
    origin: np.ndarray
    offset: np.ndarray
    side: float

    @property
    def centre(self) -> np.ndarray:
        """The centre as a unit vector."""
        angle = np.linalg.norm(self.offset)
        return (
            np.cos(angle) * self.origin[0]
            + np.sinc(angle / np.pi) * self.offset @ self.origin[1:]
        )

    def quarters(self) -> list["_Square"]:
        """Split this square into its four quadrants."""
        deltas = np.array(list(product([-1, 1], repeat=2))) * self.side / 4
        return [
            replace(self, offset=self.offset + delta, side=self.side / 2)
            for delta in deltas
        ]


def geometric_medians(
    points: DataFrame,
    key: str,
    lon_col: str,
    lat_col: str,
    tolerance: float = 9e-5,
    max_passes: int = 100,
) -> DataFrame:
    """Return ``n_points``, ``median_lat``, ``median_lon`` and ``mean_distance_km`` per non-null ``key``.

    The mean distance is guaranteed to be within a relative ``tolerance`` of the global minimum for any
    distribution of points. Raises ``RuntimeError`` if the search does not converge within ``max_passes``.
    """
    coordinates = [
        component.alias(axis)
        for axis, component in zip(_AXES, unit_vector(lon_col, lat_col))
    ]
    with cached(points.filter(isnotnull(key)).select(key, *coordinates)) as vectors:
        groups = collect_bounded(
            vectors.groupBy(key).agg(count("*"), *map(avg, _AXES)), MAX_GROUPS, "groups"
        )
        squares = [
            _Square(group, _local_basis(centroid), np.zeros(2), 0.0)
            for group, _, *centroid in groups
        ]
        best = {
            square.group: (stats.distance, square)
            for square, stats in _evaluate_squares(vectors, key, squares)
        }
        # By the triangle inequality, the median is within twice the mean distance of any point.
        squares = [
            replace(square, side=2 * min(2 * mean, math.pi))
            for mean, square in best.values()
            if mean > 0
        ]
        for _ in range(max_passes):
            evaluated = list(
                _evaluate_squares(
                    vectors,
                    key,
                    [child for square in squares for child in square.quarters()],
                )
            )
            for square, stats in evaluated:
                best[square.group] = min(
                    best[square.group],
                    (stats.distance, square),
                    key=lambda pair: pair[0],
                )
            squares = [
                square
                for square, stats in evaluated
                if stats.bound * (1 + tolerance) + _COINCIDENCE_TOLERANCE
                < best[square.group][0]
            ]
    if squares:
        raise RuntimeError(
            f"The median of {key} {squares[0].group} had not settled after {max_passes} passes"
        )
    results = []
    for group, n_points, *_ in groups:
        distance, square = best[group]
        # Round away the error from the vector conversion, so a single-point group returns its original coordinates.
        median_lon, median_lat = np.degrees(_to_lon_lat_radians(square.centre)).round(
            12
        )
        results.append(
            (group, n_points, median_lat, median_lon, distance * EARTH_RADIUS_KM)
        )
    result_ddl = (
        "n_points bigint, median_lat double, median_lon double, mean_distance_km double"
    )
    return create_local_df(
        points.sparkSession, results, f"{_key_ddl(points, key)}, {result_ddl}"
    )


def _key_ddl(df: DataFrame, key: str) -> str:
    return f"`{key}` {df.schema[key].dataType.simpleString()}"


def _to_lon_lat_radians(vector: Sequence[float]) -> tuple[float, float]:
    x, y, z = vector
    return math.atan2(y, x), math.atan2(z, math.hypot(x, y))


def _local_basis(vector: Sequence[float]) -> np.ndarray:
    """Return the up, east and north unit vectors at the position that ``vector`` points to."""
    (cos_lon, sin_lon), (cos_lat, sin_lat) = (
        (math.cos(angle), math.sin(angle)) for angle in _to_lon_lat_radians(vector)
    )
    up = [cos_lat * cos_lon, cos_lat * sin_lon, sin_lat]
    north = [-sin_lat * cos_lon, -sin_lat * sin_lon, cos_lat]
    return np.array([up, [-sin_lon, cos_lon, 0.0], north])


def _evaluate_squares(
    vectors: DataFrame, key: str, squares: Sequence[_Square]
) -> Iterator[tuple[_Square, Row]]:
    """Yield each square with the mean ``distance`` from its centre to its group's points, and its lower ``bound``."""
    basis_ddl = ", ".join(
        f"{direction}_{axis} double" for direction in _DIRECTIONS for axis in _AXES
    )
    for start in range(0, len(squares), _SQUARES_PER_SCAN):
        batch = enumerate(squares[start : start + _SQUARES_PER_SCAN], start)
        rows = [
            (
                square.group,
                i,
                square.side / math.sqrt(2),
                *_local_basis(square.centre).ravel(),
            )
            for i, square in batch
        ]
        schema = f"{_key_ddl(vectors, key)}, number int, reach double, {basis_ddl}"
        pairs = vectors.join(
            broadcast(create_local_df(vectors.sparkSession, rows, schema)), key
        )
        yield from (
            (squares[stats.number], stats)
            for stats in sorted(_lower_bounds(pairs).collect())
        )


def _lower_bounds(pairs: DataFrame) -> DataFrame:
    """Lower-bound the mean distance within radius ``reach`` of each centre: tangent plane minus a curvature term.

    The distance to a point is convex up to pi/2 radians from it. Beyond that, its curvature is at least the
    cotangent of the distance, and it never falls below its tangent by more than twice the displacement.
    """
    projections = [
        " + ".join(f"{axis} * {name}_{axis}" for axis in _AXES) + f" AS {name}"
        for name in _DIRECTIONS
    ]
    curvature_term = """CASE WHEN angle + reach <= pi() / 2 THEN 0 WHEN angle + reach >= pi() THEN 2 * reach
                  ELSE least(2 * reach, -reach * reach / 2 / tan(angle + reach)) END"""
    distance = expr(f"avg(if(angle > {_COINCIDENCE_TOLERANCE}, angle, 0))")
    max_decrease = expr(
        f"max(reach) * hypot(avg(east * per_sine), avg(north * per_sine)) + avg({curvature_term})"
    )
    return (
        pairs.selectExpr("number", "reach", *projections)
        .selectExpr("*", "sqrt(east * east + north * north) AS sine")
        .selectExpr(
            "*",
            "atan2(sine, up) AS angle",
            f"if(sine > {_COINCIDENCE_TOLERANCE}, 1 / sine, 0) AS per_sine",
        )
        .groupBy("number")
        .agg(distance.alias("distance"), (distance - max_decrease).alias("bound"))
    )
