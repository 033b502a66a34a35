"""DuckDB SQL equivalents of the ``places`` plans."""

from fareground.plans import common_sql as sql

_PICKUPS = f"""(
    SELECT *, CAST(floor(lon_start * 100) AS INT) AS cell_x, CAST(floor(lat_start * 100) AS INT) AS cell_y
    FROM {sql.TRIP_METRICS} WHERE abs(lon_start) <= 180 AND abs(lat_start) <= 90)"""
_DROPOFF_IN_RANGE = "abs(lon_end) <= 180 AND abs(lat_end) <= 90"

TOP_ROUTES_PER_HOUR = f"""
SELECT hour_of_day,
       CAST(row_number() OVER (
           PARTITION BY hour_of_day ORDER BY n_trips DESC, from_x, from_y, to_x, to_y) AS INT) AS place,
       from_x, from_y, to_x, to_y, n_trips, avg_km
FROM (
    SELECT {sql.HOUR} AS hour_of_day, cell_x AS from_x, cell_y AS from_y,
           CAST(floor(lon_end * 100) AS INT) AS to_x, CAST(floor(lat_end * 100) AS INT) AS to_y,
           count(*) AS n_trips, avg(distance_km) AS avg_km
    FROM {_PICKUPS} WHERE {_DROPOFF_IN_RANGE} AND start_ts IS NOT NULL GROUP BY ALL)
QUALIFY place <= 20
"""

PICKUP_CELL_DURATIONS = f"""
SELECT cell_x, cell_y, count(*) AS n_trips,
       min(duration_s) FILTER (place * 100 >= n * 50) AS p50_s,
       min(duration_s) FILTER (place * 100 >= n * 90) AS p90_s,
       min(duration_s) FILTER (place * 100 >= n * 99) AS p99_s
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell_x, cell_y) AS n,
           row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY duration_s) AS place
    FROM {_PICKUPS} WHERE {_DROPOFF_IN_RANGE} AND duration_s > 0)
GROUP BY cell_x, cell_y
"""

DISTANCE_OUTLIERS = f"""
WITH pickups AS {_PICKUPS},
medians AS (
    SELECT cell_x, cell_y, list(distance_km ORDER BY distance_km)[(count(*) + 1) // 2] AS median_km
    FROM pickups GROUP BY cell_x, cell_y HAVING count(*) >= 10)
SELECT id, start_ts, cell_x, cell_y, distance_km, median_km
FROM pickups JOIN medians USING (cell_x, cell_y) WHERE distance_km > 10 * median_km
"""
