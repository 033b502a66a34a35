"""DuckDB SQL equivalents of the ``longest_trips`` plans."""

from fareground.plans import common_sql as sql


def longest_per_vendor(
    trips: str, vendors: str, duration_expr: str = sql.DURATION
) -> str:
    """Build a query for the distance and duration of each vendor's longest trip."""
    return f"""
SELECT vendor, {sql.DISTANCE} AS max_distance_km, {duration_expr} AS duration_s
FROM {trips} JOIN {vendors} USING (id) WHERE {sql.HAS_POSITION}
QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY max_distance_km DESC, duration_s DESC NULLS LAST) = 1
"""


LONGEST_FROM_TEXT = longest_per_vendor(
    sql.PLAIN_TRIPS, sql.PLAIN_VENDORS, sql.DURATION_WITH_SENTINEL
)

LONGEST_FROM_CSV = longest_per_vendor(sql.CSV_TRIPS, sql.CSV_VENDORS)

VENDOR_MAX_AND_FIRST = f"""
SELECT vendor, max(distance_km) AS max_distance_km, min(id) AS first_id,
       first(duration_s ORDER BY id, duration_s NULLS LAST) AS first_duration_s
FROM {sql.TRIP_METRICS_WITH_VENDOR} GROUP BY vendor
"""

TOP_TRIPS_PER_VENDOR = f"""
SELECT vendor,
       CAST(row_number() OVER (
           PARTITION BY vendor ORDER BY distance_km DESC, duration_s DESC NULLS LAST, id) AS INT) AS place,
       id, distance_km, duration_s
FROM {sql.TRIP_METRICS_WITH_VENDOR} QUALIFY place <= 10
"""

FASTEST_TRIPS = f"""
SELECT trip_date,
       CAST(row_number() OVER (
           PARTITION BY trip_date ORDER BY speed_kmh DESC, id, vendor NULLS LAST, marked_s) AS INT) AS place,
       id, vendor, distance_km, marked_s AS duration_s, speed_kmh
FROM (
    SELECT *, {sql.DATE} AS trip_date, {sql.DURATION_WITH_SENTINEL} AS marked_s,
           distance_km * 3600 / marked_s AS speed_kmh
    FROM {sql.TRIP_METRICS_WITH_VENDOR} WHERE duration_s >= 0)
QUALIFY place <= 5
"""

_DOWNCAST_COORDINATES = ", ".join(
    f"CAST(TRY_CAST({name} AS FLOAT) AS DOUBLE) AS {name}"
    for name in ("lon_start", "lat_start", "lon_end", "lat_end")
)

ROUTE_RECONCILIATION = f"""
WITH routes AS (
    SELECT vendor, count(*) AS n_text_pairs, max(km) AS text_km,
           first(seconds ORDER BY km DESC, seconds DESC NULLS LAST) AS text_duration_s
    FROM (SELECT id, {sql.DISTANCE} AS km, {sql.DURATION_WITH_SENTINEL} AS seconds FROM {sql.PLAIN_TRIPS} WHERE {sql.HAS_POSITION})
    JOIN {sql.PLAIN_VENDORS} USING (id) GROUP BY vendor
    UNION ALL BY NAME
    SELECT vendor, count(*) AS n_csv_pairs, max({sql.DISTANCE}) AS csv_km, min(id) AS first_id,
           first({sql.DURATION} ORDER BY id, {sql.DURATION} NULLS LAST) AS first_duration_s
    FROM {sql.CSV_TRIPS} JOIN {sql.CSV_VENDORS} USING (id) WHERE {sql.HAS_POSITION} GROUP BY vendor
    UNION ALL BY NAME
    SELECT vendor, max({sql.DISTANCE}) AS staged_km
    FROM (SELECT id, {_DOWNCAST_COORDINATES} FROM {sql.CSV_TRIPS}) JOIN {sql.CSV_VENDORS} USING (id)
    WHERE {sql.HAS_POSITION} GROUP BY vendor)
SELECT vendor, coalesce(max(n_text_pairs), 0) AS n_text_pairs, coalesce(max(n_csv_pairs), 0) AS n_csv_pairs,
       max(text_km) AS text_km, max(csv_km) AS csv_km, max(staged_km) AS staged_km,
       max(text_duration_s) AS text_duration_s, max(first_id) AS first_id, max(first_duration_s) AS first_duration_s
FROM routes GROUP BY vendor
"""
