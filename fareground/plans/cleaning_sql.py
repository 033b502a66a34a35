"""DuckDB reference queries for the ``cleaning`` jobs."""

from fareground.plans import common_sql as sql
from fareground.plans.maintenance_sql import MERGED_TRIPS

VALIDATED_TRIPS = f"""
WITH versions AS (SELECT DISTINCT id, {sql.TRIP_VALUE_COLUMNS} FROM ({MERGED_TRIPS})),
reports AS (
    SELECT id, min(vendor) AS vendor, count(DISTINCT vendor) AS n
    FROM (SELECT id, vendor FROM trip_vendors UNION ALL SELECT id, vendor FROM {sql.CSV_VENDORS}) GROUP BY id)
SELECT id, {sql.TRIP_VALUE_COLUMNS}, CASE WHEN n = 1 THEN vendor END AS vendor, CAST(coalesce(n, 0) AS INT) AS n_vendors,
       {sql.DISTANCE} AS distance_km, {sql.DURATION} AS duration_s
FROM (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY id) = 1) LEFT JOIN reports USING (id)
WHERE id IS NOT NULL AND end_ts >= start_ts AND {sql.HAS_VALID_COORDINATES}
"""
