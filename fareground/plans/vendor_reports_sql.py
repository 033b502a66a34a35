"""DuckDB SQL equivalents of the ``vendor_reports`` plans."""

from fareground.plans import common_sql as sql

VENDOR_DATA_QUALITY = f"""
SELECT vendor, count(*) AS n_trips,
       count(*) FILTER ({sql.HAS_POSITION} IS NOT TRUE) AS n_no_position,
       count(*) FILTER (
           isfinite(lon_start) AND abs(lon_start) > 180 OR isfinite(lat_start) AND abs(lat_start) > 90
           OR isfinite(lon_end) AND abs(lon_end) > 180 OR isfinite(lat_end) AND abs(lat_end) > 90
       ) AS n_out_of_range,
       count(*) FILTER ({sql.DURATION} IS NULL) AS n_no_duration,
       count(*) FILTER ({sql.DURATION} = 0) AS n_zero_duration,
       count(*) FILTER ({sql.DURATION} < 0) AS n_negative_duration
FROM trips LEFT JOIN trip_vendors USING (id) GROUP BY vendor
"""

VENDOR_DAY_TOTALS = f"""
SELECT ['vendor_day', 'vendor', 'day', 'all'][grouping(vendor, trip_date) + 1] AS total_level,
       vendor, trip_date, count(*) AS n_trips, sum(distance_km) AS total_km, max(distance_km) AS max_km,
       sum(cost) FILTER (isfinite(cost)) AS total_cost
FROM (SELECT *, {sql.DATE} AS trip_date FROM {sql.TRIP_METRICS_WITH_VENDOR} WHERE start_ts IS NOT NULL)
GROUP BY CUBE (vendor, trip_date) HAVING count(*) > 0
"""

PEAK_CONCURRENT_TRIPS = """
WITH rides AS (
    SELECT DISTINCT vendor, id, start_ts, end_ts FROM trips JOIN trip_vendors USING (id)
    WHERE end_ts > start_ts),
changes AS (
    SELECT vendor, start_ts AS instant, 1 AS step FROM rides
    UNION ALL SELECT vendor, end_ts, -1 FROM rides),
levels AS (SELECT *, sum(step) OVER (PARTITION BY vendor ORDER BY instant) AS under_way FROM changes)
SELECT vendor, count(*) FILTER (step = 1) AS n_trips, CAST(max(under_way) AS BIGINT) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_ts
FROM levels GROUP BY vendor
"""
