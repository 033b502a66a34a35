"""Trip distance and speed statistics per vendor.

Three pipelines compute the longest trip from raw files: plain text, CSV queried in SQL, and CSV staged as
Parquet. A null vendor code is treated as a separate group throughout.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, min_by, struct

from fareground.operators import trips as ops
from fareground.operators.aggregates import top_per_group, value_at_first
from fareground.operators.percentiles import grouped_percentiles
from fareground.plans.deliveries import register_pair_views, stage_pairs
from fareground.scratch import new_scratch_path
from fareground.sources.delimited import read_csv, read_plain
from fareground.sources.schemas import TRIPS, VENDORS
from fareground.sources.tables import delivery_paths, read_trip_tables

METRIC_INPUT_COLUMNS = ("id", "start_ts", "end_ts", *ops.COORDINATES)

# Pre-aggregate both sides by id to avoid join skew. Spark prunes the unused duration column.
_LONGEST_QUERY = """
WITH rides AS (
    SELECT id, max(struct(distance_km, duration_s)) AS best, min(duration_s) AS least_s FROM {trips} GROUP BY id),
reports AS (SELECT DISTINCT id, vendor FROM {vendors})
SELECT vendor, max(best).distance_km AS max_distance_km, max(best).duration_s AS longest, min_by(least_s, id) AS first
FROM rides JOIN reports USING (id)
GROUP BY vendor
"""


def longest_from_text(
    spark: SparkSession, trips_path: str, vendors_path: str, strict: bool = False
) -> DataFrame:
    """Find each vendor's longest trip and its duration from plain text. A duration of 0 is reported as 100000.

    If ``strict`` is set, a malformed timestamp, coordinate or vendor code fails the job.
    """
    trips = read_plain(spark, trips_path, TRIPS, METRIC_INPUT_COLUMNS, strict)
    vendors = read_plain(spark, vendors_path, VENDORS, strict=strict)
    return ops.join_longest_per_vendor(
        ops.measured(trips, zero_as=ops.ZERO_DURATION_SENTINEL), vendors
    )


def longest_from_csv(
    spark: SparkSession,
    trips_path: str,
    vendors_path: str,
    view: str = "measured_trips",
    duration: str = "longest",
) -> DataFrame:
    """Find each vendor's longest trip and its duration from CSV, using Spark SQL.

    If ``duration`` is ``first``, the duration comes from the vendor's trip with the lowest id. The joined trips,
    with ``distance_km`` and ``duration_s``, remain registered as two temp views: ``view``, with one row per
    pair, and ``view`` + ``_weighted``, where each row represents ``n_pairs`` identical pairs.
    """
    duration_col = col(ops.validate_duration_mode(duration)).alias("duration_s")
    tables = register_pair_views(
        spark, trips_path, vendors_path, view, ops.measured, METRIC_INPUT_COLUMNS
    )
    return spark.sql(_LONGEST_QUERY, **tables).select(
        "vendor", "max_distance_km", duration_col
    )


def longest_via_parquet(
    spark: SparkSession,
    trips_path: str,
    vendors_path: str,
    stage_path: str,
    narrow_coordinates: bool = False,
    duration: str = "longest",
) -> DataFrame:
    """Stage CSV trips with their metrics and vendors as Parquet, then find each vendor's longest trip.

    If ``narrow_coordinates`` is set, coordinates are downcast to 32 bits before computing metrics and staging.
    If ``duration`` is ``first``, the duration comes from the vendor's trip with the lowest id.
    """
    ops.validate_duration_mode(duration)
    trips = read_csv(spark, trips_path, TRIPS)
    vendors = read_csv(spark, vendors_path, VENDORS)
    if narrow_coordinates:
        trips = ops.downcast_coordinates(trips)
    return ops.longest_per_vendor(
        stage_pairs(ops.measured(trips), vendors, stage_path), duration
    )


def longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's longest trip and its duration from raw text, replacing zero durations with a sentinel."""
    return longest_from_text(spark, *delivery_paths(data_dir))


def longest_trip_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's longest trip and its duration from the raw files, using Spark SQL."""
    return longest_from_csv(spark, *delivery_paths(data_dir))


def longest_trip_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's longest trip and its duration from the raw files, using a Parquet staging table."""
    return longest_via_parquet(
        spark, *delivery_paths(data_dir), new_scratch_path(spark, "measured-trips")
    )


def vendor_max_and_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's maximum distance and the duration of its first trip (lowest id)."""
    return (
        ops.join_trip_metrics_with_vendors(*read_trip_tables(spark, data_dir))
        .groupBy("vendor")
        .agg(
            F.max("distance_km").alias("max_distance_km"),
            F.min("id").alias("first_id"),
            value_at_first("duration_s", order_by="id").alias("first_duration_s"),
        )
    )


def top_trips_per_vendor(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each vendor's ``k`` longest trips, since the single longest is often a GPS error."""
    pairs = ops.join_trip_metrics_with_vendors(*read_trip_tables(spark, data_dir))
    longest = top_per_group(pairs, ["vendor"], ops.longest_first_order(), k, "n_pairs")
    return longest.select("vendor", "place", "id", "distance_km", "duration_s")


def fastest_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each day's ``k`` fastest trips with their vendors. A duration of 0 is treated as 100000 seconds."""
    trips, vendors = read_trip_tables(spark, data_dir)
    metrics = ops.with_date(
        ops.measured(trips, zero_as=ops.ZERO_DURATION_SENTINEL)
    ).filter(col("duration_s") > 0)
    metrics = metrics.withColumn(
        "speed_kmh", col("distance_km") * 3600 / col("duration_s")
    )
    order = [desc("speed_kmh"), "id", asc_nulls_last("vendor"), "duration_s"]
    fastest = top_per_group(
        ops.join_vendors_weighted(metrics, vendors), ["trip_date"], order, k, "n_pairs"
    )
    return fastest.select(
        "trip_date", "place", "id", "vendor", "distance_km", "duration_s", "speed_kmh"
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each vendor's p50, p90 and p99 trip distance, which are more robust to outliers than the maximum.

    Each estimate is an observed distance whose rank is off by at most ``rank_error`` times the vendor's trip
    count. With this tolerance, a single histogram pass is almost always enough.
    """
    percentiles = {"p50_km": 50, "p90_km": 90, "p99_km": 99}
    pairs = ops.join_trip_metrics_with_vendors(*read_trip_tables(spark, data_dir))
    return grouped_percentiles(
        pairs,
        ["vendor"],
        "distance_km",
        percentiles,
        "n_pairs",
        rank_error,
        resolution=2048,
    )


def _aggregate_by_vendor(
    trips: DataFrame, vendors: DataFrame, **columns: Column
) -> DataFrame:
    """Aggregate by vendor over per-id rows with ``n_pairs``, ``best`` (longest trip) and ``least_s`` (min duration)."""
    longest = F.max(struct("distance_km", "duration_s")).alias("best")
    trip_stats = trips.groupBy("id").agg(
        count("*").alias("n_trips"), longest, F.min("duration_s").alias("least_s")
    )
    joined = trip_stats.join(vendors.groupBy("id", "vendor").count(), "id")
    joined = joined.withColumn("n_pairs", col("n_trips") * col("count"))
    return joined.groupBy("vendor").agg(
        *[column.alias(name) for name, column in columns.items()]
    )


def reconcile_routes(
    spark: SparkSession, trips_path: str, vendors_path: str, stage_path: str
) -> DataFrame:
    """Compare each vendor's longest trip across the three pipelines to expose discrepancies.

    The text pipeline ignores quotes and replaces zero durations with a sentinel, and the staged pipeline uses
    32-bit coordinates. The first trip comes from the CSV pipeline. A vendor missing from a pipeline gets a zero
    pair count and null metrics for it.
    """
    max_km = F.max("best.distance_km")
    n_pairs = F.sum("n_pairs")
    text_df = _aggregate_by_vendor(
        ops.measured(
            read_plain(spark, trips_path, TRIPS, METRIC_INPUT_COLUMNS),
            zero_as=ops.ZERO_DURATION_SENTINEL,
        ),
        read_plain(spark, vendors_path, VENDORS),
        n_text_pairs=n_pairs,
        text_km=max_km,
        text_duration_s=F.max("best")["duration_s"],
    )
    csv_df = _aggregate_by_vendor(
        ops.measured(read_csv(spark, trips_path, TRIPS, METRIC_INPUT_COLUMNS)),
        read_csv(spark, vendors_path, VENDORS),
        n_csv_pairs=n_pairs,
        csv_km=max_km,
        first_id=F.min("id"),
        first_duration_s=min_by("least_s", "id"),
    )
    staged_df = longest_via_parquet(
        spark, trips_path, vendors_path, stage_path, narrow_coordinates=True
    )
    staged_df = staged_df.select("vendor", col("max_distance_km").alias("staged_km"))
    combined_df = text_df.unionByName(csv_df, allowMissingColumns=True).unionByName(
        staged_df, allowMissingColumns=True
    )
    count_cols = ["n_text_pairs", "n_csv_pairs"]
    output_cols = [
        *count_cols,
        "text_km",
        "csv_km",
        "staged_km",
        "text_duration_s",
        "first_id",
        "first_duration_s",
    ]
    return (
        combined_df.groupBy("vendor")
        .agg(*[F.max(name).alias(name) for name in output_cols])
        .fillna(0, count_cols)
    )


def longest_trip_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vendor's longest trip in the raw files across the text, CSV and staged pipelines."""
    return reconcile_routes(
        spark, *delivery_paths(data_dir), new_scratch_path(spark, "measured-trips")
    )
