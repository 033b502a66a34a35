"""DuckDB reference queries for ``views``."""

from fareground.plans import common_sql as sql

ENRICHED_TRIPS = f"""
SELECT id, start_ts, {sql.HOUR} AS hour_of_day, strftime(start_ts, '%H') AS hour_label,
       CASE WHEN {sql.HAS_POSITION} THEN {sql.DISTANCE} END AS distance_km,
       {sql.DURATION} AS duration_s, {sql.DURATION_WITH_SENTINEL} AS marked_duration_s
FROM trips
"""

VENDOR_SHIFTS = f"""
SELECT vendor, CASE WHEN {sql.HOUR} BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS shift,
       count(*) AS n_trips, avg(distance_km) AS avg_km, max(duration_s) AS max_duration_s
FROM {sql.TRIP_METRICS_WITH_VENDOR} WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""
