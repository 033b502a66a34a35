"""Temporary views for ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fareground.operators import trips as ops
from fareground.sources.tables import read_table, read_trip_tables

# Default query for ``sql_over_view``: trip metrics by vendor and day/night shift.
# Both sides are pre-aggregated by id to avoid skew in the join.
VENDOR_SHIFTS_QUERY = """
WITH reports AS (SELECT id, vendor, count(*) AS n_reports FROM trip_vendors GROUP BY id, vendor),
rides AS (
    SELECT id,
           CASE WHEN hour_of_day BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS shift,
           count(*) AS n_rides,
           sum(distance_km) AS total_km,
           max(duration_s) AS longest_s
    FROM enriched_trips
    WHERE distance_km IS NOT NULL AND hour_of_day IS NOT NULL
    GROUP BY ALL
)
SELECT vendor,
       shift,
       CAST(sum(n_rides * n_reports) AS BIGINT) AS n_trips,
       sum(total_km * n_reports) / sum(n_rides * n_reports) AS avg_km,
       max(longest_s) AS max_duration_s
FROM rides JOIN reports USING (id)
GROUP BY ALL
"""


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as session-scoped temporary views and run ``query``."""
    for view_name, df in tables.items():
        df.createOrReplaceTempView(view_name)
    return spark.sql(query)


def sql_over_view(
    spark: SparkSession, data_dir: str, query: str = VENDOR_SHIFTS_QUERY
) -> DataFrame:
    """Run a SQL query against the ``trips``, ``trip_vendors`` and ``enriched_trips`` views.

    ``enriched_trips`` contains the trip columns plus those added by ``enrich_trips``. Views are lazy,
    so a query reads and computes only the columns it references.
    """
    trips, vendors = read_trip_tables(spark, data_dir)
    return run_sql(
        spark,
        query,
        {
            "trips": trips,
            "trip_vendors": vendors,
            "enriched_trips": ops.enriched(trips),
        },
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's hour, great-circle distance and duration, with null for values that cannot be derived."""
    return ops.enriched(read_table(spark, data_dir, "trips")).drop(
        "end_ts", *ops.COORDINATES, "cost"
    )
