"""DuckDB reference queries for the final output of the streaming jobs in ``trips``."""

from fareground.plans import common_sql as sql
from fareground.plans.longest_trips_sql import TOP_TRIPS_PER_VENDOR

DISTINCT_USABLE_TRIPS = f"""
SELECT DISTINCT id, {sql.TRIP_VALUE_COLUMNS} FROM {sql.CSV_TRIPS} WHERE {sql.IS_COMPLETE} AND {sql.HAS_POSITION}
"""

HOURLY_CENTROID = f"""
SELECT {sql.HOUR} AS hour_of_day, count(*) AS n_trips, {sql.CENTROID} FROM {sql.TRIP_METRICS} GROUP BY 1
"""

PICKUP_WINDOWS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, start_ts) - to_minutes(earlier) AS window_start,
       count(*) AS n_trips, {sql.CENTROID}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {sql.TRIP_METRICS} WHERE start_ts IS NOT NULL)
GROUP BY 1
"""

LONGEST_TRIPS = f"""
SELECT vendor, id, distance_km AS max_distance_km, duration_s FROM ({TOP_TRIPS_PER_VENDOR}) WHERE place = 1
"""

MATCHED_PAIRS = (
    f"SELECT id, vendor, start_ts, end_ts, cost FROM {sql.TRIP_METRICS_WITH_VENDOR}"
)
