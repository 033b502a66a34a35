"""DuckDB SQL equivalents of the ``maintenance`` plans."""

from fareground.plans import common_sql as sql
from fareground.plans.longest_trips_sql import longest_per_vendor

MERGED_TRIPS = f"""
WITH delivered AS (
    SELECT id, {sql.TRIP_VALUE_COLUMNS} FROM {sql.CSV_TRIPS} WHERE {sql.IS_COMPLETE}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id))
SELECT *, 'kept' AS origin FROM trips ANTI JOIN delivered USING (id)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM trips) THEN 'updated' ELSE 'inserted' END FROM delivered
"""

CENTROIDS_BY_DATE_AND_HOUR = f"""
SELECT {sql.DATE} AS trip_date, {sql.HOUR} AS hour_of_day, count(*) AS n_trips, {sql.CENTROID}
FROM {sql.CSV_TRIPS} WHERE {sql.HAS_POSITION} AND start_ts IS NOT NULL GROUP BY 1, 2
"""

LONGEST_STORED_TRIP = longest_per_vendor("trips", "trip_vendors")

DATE_PARTITION_SUMMARY = f"""
SELECT {sql.DATE} AS trip_date, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(start_ts) AS first_start, max(start_ts) AS last_start
FROM trips GROUP BY 1
"""
