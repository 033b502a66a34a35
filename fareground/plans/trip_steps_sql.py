"""DuckDB SQL equivalents of the ``trip_steps`` plans."""

from fareground.plans import common_sql as sql
from fareground.plans.longest_trips_sql import VENDOR_MAX_AND_FIRST, longest_per_vendor
from fareground.plans.views_sql import ENRICHED_TRIPS

STORED_TRIPS = f"SELECT id, {sql.TRIP_VALUE_COLUMNS} FROM trips"

TRIP_TEXT = "SELECT line FROM trip_lines"

TRIPS_CSV_ROUND_TRIP = """
SELECT nullif(id, '') AS id, start_ts, end_ts,
       CASE WHEN isfinite(lon_start) THEN lon_start END AS lon_start,
       CASE WHEN isfinite(lat_start) THEN lat_start END AS lat_start,
       CASE WHEN isfinite(lon_end) THEN lon_end END AS lon_end,
       CASE WHEN isfinite(lat_end) THEN lat_end END AS lat_end,
       CASE WHEN isfinite(cost) THEN cost END AS cost
FROM trips
"""

TRIPS_WITH_METRICS = f"SELECT * FROM {sql.TRIP_METRICS}"

TRIP_TEXT_FIELDS = f"""
SELECT line_id, f[1] AS id, f[2] AS start_ts, f[3] AS end_ts, f[4] AS lon_start, f[5] AS lat_start,
       f[6] AS lon_end, f[7] AS lat_end, f[8] AS cost
FROM (SELECT line_id, {sql.PLAIN_FIELDS} AS f FROM trip_lines)
"""

TRIP_LINE_NUMBERS = f"SELECT line_id, lon_start, lat_start, lon_end, lat_end, cost FROM {sql.PLAIN_TRIPS}"

TRIP_LINE_TIMES = f"SELECT line_id, start_ts, end_ts FROM {sql.PLAIN_TRIPS}"

PICKUPS = """
SELECT id AS trip_id, start_ts AS pickup_ts, lon_start AS pickup_lon, lat_start AS pickup_lat FROM trips
"""

TRIPS_WITH_POSITION = f"{STORED_TRIPS} WHERE {sql.HAS_POSITION}"

PICKUP_HOURS = f"SELECT id, start_ts, hour_of_day, hour_label FROM ({ENRICHED_TRIPS})"

TRIPS_IN_HOUR_ORDER = f"{PICKUP_HOURS} ORDER BY hour_of_day NULLS LAST, start_ts NULLS LAST, id NULLS LAST"

TRIP_DURATIONS = f"SELECT id, start_ts, end_ts, {sql.DURATION} AS duration_s FROM trips"

TRIP_DISTANCES = f"""
SELECT id, lon_start, lat_start, lon_end, lat_end,
       CASE WHEN {sql.HAS_POSITION} THEN {sql.DISTANCE} END AS distance_km
FROM trips
"""

ALL_VENDOR_PAIRS = f"SELECT id, vendor, {sql.TRIP_VALUE_COLUMNS} FROM trips JOIN trip_vendors USING (id)"

FIRST_VENDOR_ROWS = """
SELECT id, vendor FROM trip_vendors WHERE id IS NOT NULL ORDER BY id, vendor NULLS LAST LIMIT 100
"""

STORED_HOURLY_CENTROID = f"""
SELECT {sql.HOUR} AS hour_of_day, count(*) AS n_trips, {sql.CENTROID} FROM trips WHERE {sql.HAS_POSITION} GROUP BY 1
"""

STORED_LONGEST_TRIP = longest_per_vendor("trips", "trip_vendors")

VENDOR_MAX_DISTANCE = f"SELECT vendor, max_distance_km FROM ({VENDOR_MAX_AND_FIRST})"

VENDOR_FIRST_DURATION = f"SELECT vendor, first_duration_s FROM ({VENDOR_MAX_AND_FIRST})"
