"""Intermediate steps of the trip pipelines as separate tables, for tracing where rows change or are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from fareground.frames import repartition_small_scan
from fareground.functions import clock
from fareground.operators import trips as ops
from fareground.operators.aggregates import value_at_first
from fareground.operators.joins import with_join_hint
from fareground.plans.matching import first_vendor_rows
from fareground.scratch import new_scratch_path
from fareground.sources.delimited import cast_fields, read_csv, split_fields, write_csv
from fareground.sources.lines import read_lines, read_numbered_lines, write_lines
from fareground.sources.schemas import TRIPS
from fareground.sources.tables import read_table, read_trip_tables, stage, table_path


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored trips with their declared schema."""
    return read_table(spark, data_dir, "trips")


def export_trip_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archived trip lines to text files and read them back."""
    output = output or new_scratch_path(spark, "trip-text")
    write_lines(read_table(spark, data_dir, "trip_lines"), output)
    return read_lines(spark, output).select("line")


def export_trip_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored trips to headerless CSV and read them back."""
    output = output or new_scratch_path(spark, "trip-csv")
    write_csv(stored_trips(spark, data_dir), output)
    return read_csv(spark, output, TRIPS)


def export_measured_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add distance and duration to trips with usable coordinates, export to Parquet and read them back."""
    return stage(
        ops.measured(stored_trips(spark, data_dir)),
        output or new_scratch_path(spark, "measured-trips"),
    )


def trip_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw trip line on commas into string fields, without casting."""
    lines = repartition_small_scan(
        read_numbered_lines(spark, table_path(data_dir, "trip_lines"))
    )
    return split_fields(lines, TRIPS.names).select("line_id", *TRIPS.names)


def trip_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw trip line's coordinates and cost as numbers; unparseable values become null."""
    return cast_fields(
        trip_text_fields(spark, data_dir).select("line_id", *ops.COORDINATES, "cost"),
        TRIPS,
    )


def trip_line_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw trip line's start and end as wall-clock timestamps; unparseable values become null."""
    return cast_fields(
        trip_text_fields(spark, data_dir).select("line_id", "start_ts", "end_ts"), TRIPS
    )


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each trip's id, pickup time and pickup coordinates, pruning all other columns from the scan."""
    renames = {
        "id": "trip_id",
        "start_ts": "pickup_ts",
        "lon_start": "pickup_lon",
        "lat_start": "pickup_lat",
    }
    return stored_trips(spark, data_dir).select(*renames).withColumnsRenamed(renames)


def located_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose four coordinates are finite and non-zero."""
    return ops.located(stored_trips(spark, data_dir))


def pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup hour as an integer and as a two-digit string."""
    trips = ops.with_hour(stored_trips(spark, data_dir))
    return trips.select(
        "id",
        "start_ts",
        "hour_of_day",
        clock.hour_label("start_ts").alias("hour_label"),
    )


def trips_in_hour_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort trips by hour of day, then by start time and id to spread skewed hours across tasks."""
    sort_keys = [asc_nulls_last(name) for name in ("hour_of_day", "start_ts", "id")]
    # Break ties by partition id so that even large groups of exact duplicates are split across tasks.
    return pickup_hours(spark, data_dir).orderBy(*sort_keys, spark_partition_id())


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's signed duration in wall-clock seconds."""
    return ops.with_duration(stored_trips(spark, data_dir)).select(
        "id", "start_ts", "end_ts", "duration_s"
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's great-circle distance in kilometres."""
    return ops.with_distance(stored_trips(spark, data_dir)).select(
        "id", *ops.COORDINATES, "distance_km"
    )


def all_vendor_pairs(
    spark: SparkSession, data_dir: str, strategy: str = "auto"
) -> DataFrame:
    """Join trips to their vendor rows without filtering on coordinates, returning one row per match."""
    trips, vendors = read_trip_tables(spark, data_dir)
    return ops.join_vendors(trips, with_join_hint(vendors, strategy))


def vendor_pairs_by_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``all_vendor_pairs``, broadcasting the vendor table if it is small enough, to avoid shuffling trips."""
    return all_vendor_pairs(spark, data_dir, "broadcast")


def vendor_pairs_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``all_vendor_pairs`` as a sort-merge join, without broadcasting either side."""
    return all_vendor_pairs(spark, data_dir, "merge")


def chosen_vendor_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the first ``n`` stored vendor rows, as a limited join would select them."""
    return first_vendor_rows(read_table(spark, data_dir, "trip_vendors"), n)


def stored_hourly_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and pickup centroid per hour of day for stored trips with usable coordinates."""
    return ops.pickup_centroids(
        ops.with_hour(located_trips(spark, data_dir)), ["hour_of_day"]
    )


def stored_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and duration of each vendor's longest stored trip."""
    return ops.longest_per_vendor(
        ops.join_trip_metrics_with_vendors(*read_trip_tables(spark, data_dir))
    )


def vendor_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum trip distance per vendor."""
    vendor_trips = ops.join_trip_metrics_with_vendors(
        *read_trip_tables(spark, data_dir)
    )
    return vendor_trips.groupBy("vendor").agg(
        F.max("distance_km").alias("max_distance_km")
    )


def vendor_first_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each vendor's lowest-id trip with usable coordinates."""
    vendor_trips = ops.join_trip_metrics_with_vendors(
        *read_trip_tables(spark, data_dir)
    )
    return vendor_trips.groupBy("vendor").agg(
        value_at_first("duration_s", order_by="id").alias("first_duration_s")
    )
