"""Build the trip reporting table with one validated row per trip, and quarantine rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from fareground.operators import trip_lines
from fareground.operators import trips as ops
from fareground.operators.skew import Skew, salted_join
from fareground.plans.maintenance import upsert_trip_deliveries
from fareground.scratch import new_scratch_path
from fareground.sources.delimited import read_csv
from fareground.sources.lines import read_lines
from fareground.sources.schemas import TRIPS, VENDORS
from fareground.sources.tables import delivery_paths, read_table, stage, write_parquet


def _rejection_reason() -> Column:
    """Return the reason for the first row-level check a trip fails, or null if it passes them all."""
    return (
        when(isnull("id"), "no_id")
        .when(isnull("start_ts") | isnull("end_ts"), "no_time")
        .when(col("end_ts") < col("start_ts"), "ends_before_start")
        .when(~coalesce(ops.has_valid_coordinates(), lit(False)), "off_the_map")
    )


def deduplicate_consistent_trips(trips: DataFrame) -> DataFrame:
    """Return one row for each id whose rows are all identical, checked by comparing its min and max row."""
    row = struct(*TRIPS.names)
    min_max_rows = trips.groupBy("id").agg(
        F.min(row).alias("least"), F.max(row).alias("greatest")
    )
    return min_max_rows.filter(col("least") == col("greatest")).select("least.*")


def resolve_vendors(vendors: DataFrame) -> DataFrame:
    """For each id with a non-null vendor, return the distinct count ``n_vendors`` and the ``vendor`` if unique."""
    vendors_by_id = vendors.dropna().distinct().groupBy("id")
    n_vendors = count("*").cast("int")
    return vendors_by_id.agg(
        when(n_vendors == 1, F.min("vendor")).alias("vendor"),
        n_vendors.alias("n_vendors"),
    )


def clean_trip_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one validated row per stored or delivered trip, with its vendor, distance and duration.

    Overwrites ``trips``, ``rejected_rows`` and ``rejected_lines`` (incomplete lines) under ``output``. Each
    rejected record includes a reason. If an id has conflicting rows, all of them are rejected.
    """
    output, (trips_path, vendors_path) = output or new_scratch_path(
        spark, "clean"
    ), delivery_paths(data_dir)
    trips = upsert_trip_deliveries(spark, data_dir).drop("origin")
    vendors = read_table(spark, data_dir, "trip_vendors").union(
        read_csv(spark, vendors_path, VENDORS)
    )
    accepted = (
        deduplicate_consistent_trips(trips)
        .filter(_rejection_reason().isNull())
        .join(resolve_vendors(vendors), "id", "left")
    )
    published = stage(
        ops.measured(accepted.fillna({"n_vendors": 0})), f"{output}/trips", replace=True
    )

    rejected = salted_join(
        trips,
        published.select("id"),
        "id",
        Skew.measure(trips, published, "id"),
        "left_anti",
    )
    reason = coalesce(_rejection_reason(), lit("conflicting_rows"))
    write_parquet(
        rejected.withColumn("reason", reason), f"{output}/rejected_rows", replace=True
    )
    incomplete = trip_lines.parse_and_validate(read_lines(spark, trips_path)).filter(
        ~trip_lines.is_complete()
    )
    write_parquet(
        trip_lines.get_rejected_lines(incomplete),
        f"{output}/rejected_lines",
        replace=True,
    )
    return published
