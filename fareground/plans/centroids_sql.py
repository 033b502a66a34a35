"""DuckDB reference queries for the ``centroids`` jobs."""

from fareground.plans import common_sql as sql

CENTROID_FROM_TEXT = f"""
SELECT {sql.HOUR} AS hour_of_day, {sql.CENTROID} FROM {sql.PLAIN_TRIPS} WHERE {sql.HAS_POSITION} GROUP BY 1
"""

CENTROID_WITH_VENDOR = f"""
SELECT {sql.HOUR} AS hour_of_day, {sql.CENTROID}
FROM {sql.CSV_TRIPS} JOIN {sql.CSV_VENDORS} USING (id) WHERE {sql.HAS_POSITION} GROUP BY 1
"""

CENTROID_VARIANTS = f"""
SELECT rule_set, {sql.HOUR} AS hour_of_day, count(*) AS n_trips, {sql.CENTROID}
FROM (
    SELECT 'no_join' AS rule_set, * FROM trips WHERE {sql.HAS_POSITION}
    UNION ALL
    SELECT 'joined', trips.* FROM trips JOIN trip_vendors USING (id) WHERE {sql.HAS_POSITION}
    UNION ALL
    SELECT 'joined_any_lat_end', trips.* FROM trips JOIN trip_vendors USING (id)
    WHERE {sql.has_position("lon_start", "lat_start", "lon_end")})
GROUP BY 1, 2
"""

VENDOR_HOURLY_CENTROID = f"""
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY hour_of_day) AS hour_share
FROM (
    SELECT vendor, {sql.HOUR} AS hour_of_day, count(*) AS n_trips, {sql.CENTROID}
    FROM {sql.TRIP_METRICS_WITH_VENDOR} WHERE start_ts IS NOT NULL GROUP BY 1, 2)
"""

WEEKDAY_HOUR_DRIFT = f"""
SELECT *, {sql.haversine_km("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")} AS drift_km
FROM (
    SELECT CAST(isodow(start_ts) AS INT) AS day_of_week, {sql.HOUR} AS hour_of_day, count(*) AS n_trips,
           avg(lat_start) AS pickup_lat, avg(lon_start) AS pickup_lon,
           avg(lat_end) AS dropoff_lat, avg(lon_end) AS dropoff_lon
    FROM trips WHERE {sql.HAS_POSITION} AND start_ts IS NOT NULL GROUP BY 1, 2)
"""

HOURLY_PICKUP_SPREAD = f"""
WITH kept AS (SELECT *, {sql.HOUR} AS hour_of_day FROM trips WHERE {sql.HAS_POSITION}),
centroids AS (SELECT hour_of_day, {sql.CENTROID} FROM kept GROUP BY 1),
offsets AS (
    SELECT hour_of_day, {sql.haversine_km("lon_start", "lat_start", "avg_lon", "avg_lat")} AS km
    FROM kept JOIN centroids USING (hour_of_day))
SELECT hour_of_day, count(*) AS n_trips, avg(km) AS mean_offset_km, max(km) AS max_offset_km,
       count(*) FILTER (km <= 3) AS n_within_3km
FROM offsets GROUP BY 1
"""
