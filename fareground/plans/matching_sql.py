"""DuckDB SQL equivalents of the ``matching`` plans."""

from fareground.plans import common_sql as sql

TRIPS_OF_FIRST_VENDOR_ROWS = f"""
WITH chosen AS (
    SELECT id, vendor FROM {sql.CSV_VENDORS} WHERE id IS NOT NULL ORDER BY id, vendor NULLS LAST LIMIT 100)
SELECT id, vendor, {sql.TRIP_VALUE_COLUMNS} FROM {sql.CSV_TRIPS} JOIN chosen USING (id)
"""

TRIPS_WITH_VENDOR = (
    f"SELECT id, vendor, {sql.TRIP_VALUE_COLUMNS} FROM {sql.TRIP_METRICS_WITH_VENDOR}"
)

_ROWS_PER_ID = """(
    SELECT coalesce(t.id, v.id) AS id, coalesce(t.n, 0) AS n_trip_rows, coalesce(v.n, 0) AS n_vendor_rows,
           n_vendors
    FROM (SELECT id, count(*) AS n FROM trips GROUP BY id) t
    FULL JOIN (SELECT id, count(*) AS n, count(DISTINCT vendor) AS n_vendors FROM trip_vendors GROUP BY id) v
        ON t.id IS NOT DISTINCT FROM v.id)"""

VENDOR_MATCH_AUDIT = f"""
SELECT CASE WHEN id IS NULL THEN 'null_id'
            WHEN n_vendor_rows = 0 THEN 'no_vendor_row'
            WHEN n_trip_rows = 0 THEN 'no_trip'
            WHEN n_vendors > 1 THEN 'vendor_conflict'
            WHEN n_trip_rows + n_vendor_rows > 2 THEN 'repeated'
            ELSE 'one_to_one' END AS match_status,
       count(id) AS n_ids,
       CAST(sum(n_trip_rows) AS BIGINT) AS n_trip_rows,
       CAST(sum(n_vendor_rows) AS BIGINT) AS n_vendor_rows,
       CAST(sum(CASE WHEN id IS NULL THEN 0 ELSE n_trip_rows * n_vendor_rows END) AS BIGINT) AS n_joined_rows
FROM {_ROWS_PER_ID} GROUP BY 1
"""
