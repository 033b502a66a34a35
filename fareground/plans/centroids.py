"""Pickup location statistics by hour of day.

The hourly centroid has three implementations over delivered files: plain text, CSV queried in SQL, and
CSV staged as Parquet. The first ignores vendors; the other two count a trip once per matching vendor row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from fareground.frames import repartition_small_scan
from fareground.functions import clock, geo
from fareground.operators import trips as ops
from fareground.operators.aggregates import grouped_mean
from fareground.operators.geomedian import geometric_medians
from fareground.plans.deliveries import register_pair_views, stage_pairs
from fareground.scratch import new_scratch_path
from fareground.sources.delimited import read_csv, read_plain
from fareground.sources.schemas import TRIPS, VENDORS
from fareground.sources.tables import (
    delivery_paths,
    read_table,
    read_trip_tables,
    table_path,
)

# Pre-aggregate both sides by id so that hot keys cannot skew the join.
_CENTROID_QUERY = """
WITH pickups AS (
    SELECT id, hour(start_ts) AS hour_of_day, count(*) AS n_trips, sum(lat_start) AS lats, sum(lon_start) AS lons
    FROM {trips} GROUP BY ALL),
reports AS (SELECT id, count(*) AS n_reports FROM {vendors} GROUP BY id)
SELECT hour_of_day,
       sum(lats * n_reports) / sum(double(n_trips) * n_reports) AS avg_lat,
       sum(lons * n_reports) / sum(double(n_trips) * n_reports) AS avg_lon
FROM pickups JOIN reports USING (id)
GROUP BY hour_of_day
ORDER BY hour_of_day NULLS LAST
"""


def _compute_hourly_centroids(trips: DataFrame) -> DataFrame:
    centroids = ops.pickup_centroids(ops.with_hour(trips), ["hour_of_day"])
    return centroids.drop("n_trips").orderBy(asc_nulls_last("hour_of_day"))


def centroid_from_text(
    spark: SparkSession, trips_path: str, strict: bool = False
) -> DataFrame:
    """Compute the mean pickup position per hour of day from plain-text trip files, ordered by hour.

    Trips without a parseable start time are grouped under a null hour. With ``strict``, a malformed start
    time or coordinate fails the job instead.
    """
    trips = read_plain(spark, trips_path, TRIPS, ["start_ts", *ops.COORDINATES], strict)
    return _compute_hourly_centroids(ops.located(trips))


def centroid_from_csv(
    spark: SparkSession, trips_path: str, vendors_path: str, view: str = "vendor_trips"
) -> DataFrame:
    """Compute the hourly centroid of CSV trips with a matching vendor row, using Spark SQL.

    The joined trips remain queryable as ``view``, with one row per trip-vendor pair, and as ``view`` +
    ``_weighted``, where each row represents ``n_pairs`` identical pairs.
    """
    tables = register_pair_views(
        spark,
        trips_path,
        vendors_path,
        view,
        ops.located,
        ["id", "start_ts", *ops.COORDINATES],
    )
    return spark.sql(_CENTROID_QUERY, **tables)


def centroid_via_parquet(
    spark: SparkSession, trips_path: str, vendors_path: str, stage_path: str
) -> DataFrame:
    """Join CSV trips with usable coordinates to vendors, stage them as Parquet and compute the hourly centroid."""
    trips = ops.located(read_csv(spark, trips_path, TRIPS))
    vendors = read_csv(spark, vendors_path, VENDORS)
    return _compute_hourly_centroids(stage_pairs(trips, vendors, stage_path))


def hourly_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pickup position per hour of day from the raw trip lines."""
    return centroid_from_text(spark, table_path(data_dir, "trip_lines"))


def hourly_centroid_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly centroid of delivered trips with a matching vendor row, using Spark SQL."""
    return centroid_from_csv(spark, *delivery_paths(data_dir))


def hourly_centroid_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly centroid of delivered trips with a matching vendor row, using a staging table."""
    return centroid_via_parquet(
        spark, *delivery_paths(data_dir), new_scratch_path(spark, "vendor-trips")
    )


def centroid_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly centroid under three rule sets to compare the effect of each rule.

    ``no_join`` uses trips with usable coordinates, ``joined`` counts them once per vendor row, and
    ``joined_any_lat_end`` does the same without checking the drop-off latitude. The last two share one join.
    """
    trips, vendors = read_trip_tables(spark, data_dir)
    trips = ops.with_hour(trips)
    keys = ["rule_set", "hour_of_day"]
    no_join_centroids = ops.pickup_centroids(
        ops.located(trips).withColumn("rule_set", lit("no_join")), keys
    )

    pairs = ops.join_vendors_weighted(
        ops.located(trips, [*ops.PICKUP, "lon_end"]), vendors
    )
    lenient_rules = ["joined_any_lat_end"]
    rule_sets = when(
        geo.is_usable("lat_end"), lit(["joined", *lenient_rules])
    ).otherwise(lit(lenient_rules))
    joined_centroids = ops.pickup_centroids(
        pairs.withColumn("rule_set", explode(rule_sets)), keys, "n_pairs"
    )
    return no_join_centroids.unionByName(joined_centroids)


def vendor_hourly_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickup centroid per vendor and hour, with the vendor's ``hour_share`` of that hour's trips."""
    trips, vendors = read_trip_tables(spark, data_dir)
    pairs = ops.join_vendors_weighted(
        ops.with_hour(ops.filter_with_position_and_start(trips)), vendors
    )
    centroids = ops.pickup_centroids(pairs, ["vendor", "hour_of_day"], "n_pairs")
    hourly_total = F.sum("n_trips").over(Window.partitionBy("hour_of_day"))
    return centroids.withColumn("hour_share", col("n_trips") / hourly_total)


def weekday_hour_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the pickup and drop-off centroids per day of week and hour."""
    trips = ops.with_hour(
        ops.filter_with_position_and_start(read_table(spark, data_dir, "trips"))
    )
    means = grouped_mean(
        trips,
        [clock.day_of_week("start_ts").alias("day_of_week"), "hour_of_day"],
        {
            "pickup_lat": "lat_start",
            "pickup_lon": "lon_start",
            "dropoff_lat": "lat_end",
            "dropoff_lon": "lon_end",
        },
    )
    return means.withColumn(
        "drift_km",
        geo.haversine("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"),
    )


def hourly_pickup_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distances between pickups and their hourly centroid.

    The trips are scanned twice but never shuffled, because the 24 centroids are broadcast.
    """
    trips = ops.with_hour(
        ops.filter_with_position_and_start(read_table(spark, data_dir, "trips"))
    )
    centroids = ops.pickup_centroids(trips, ["hour_of_day"]).drop("n_trips")
    offsets = trips.join(broadcast(centroids), "hour_of_day").select(
        "hour_of_day",
        geo.haversine(*ops.PICKUP, "avg_lon", "avg_lat").alias("offset_km"),
    )
    return offsets.groupBy("hour_of_day").agg(
        count("*").alias("n_trips"),
        avg("offset_km").alias("mean_offset_km"),
        F.max("offset_km").alias("max_offset_km"),
        count_if(col("offset_km") <= 3).alias("n_within_3km"),
    )


def hourly_median_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of pickups per hour, which is robust to outlier coordinates."""
    trips = ops.with_hour(
        ops.filter_with_position_and_start(
            repartition_small_scan(read_table(spark, data_dir, "trips"))
        )
    )
    return geometric_medians(trips, "hour_of_day", *ops.PICKUP).withColumnRenamed(
        "n_points", "n_trips"
    )
