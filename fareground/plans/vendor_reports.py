"""Per-vendor reports on business metrics and meter data quality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, grouping_id, lit, when

from fareground.functions import geo
from fareground.functions.numeric import any_of, finite_or_null, is_finite
from fareground.operators import trips as ops
from fareground.operators.concurrency import peak_overlap
from fareground.sources.tables import read_trip_tables


def _data_quality_checks() -> dict[str, Column]:
    limits = zip(ops.COORDINATES, [geo.MAX_LONGITUDE, geo.MAX_LATITUDE] * 2)
    duration = col("duration_s")
    return {
        "no_position": ~coalesce(ops.has_position(), lit(False)),
        "out_of_range": any_of(
            is_finite(name) & (F.abs(name) > limit) for name, limit in limits
        ),
        "no_duration": duration.isNull(),
        "zero_duration": duration == 0,
        "negative_duration": duration < 0,
    }


def vendor_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with invalid coordinates or durations per vendor to identify unreliable meters.

    A trip without a vendor row is counted once, under a null vendor. A trip can fail multiple checks.
    """
    trips, vendors = read_trip_tables(spark, data_dir)
    checks = _data_quality_checks()
    flagged = ops.with_duration(trips).withColumns(checks).select("id", *checks)
    vendor_trips = ops.join_vendors_weighted(
        flagged, vendors, keep_unmatched=True
    ).fillna({"n_pairs": 1})
    failure_counts = [
        F.sum(when(col(name), col("n_pairs")).otherwise(0)).alias(f"n_{name}")
        for name in checks
    ]
    return vendor_trips.groupBy("vendor").agg(
        F.sum("n_pairs").alias("n_trips"), *failure_counts
    )


def vendor_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, distance and revenue by vendor and day, with subtotals for each and a grand total.

    ``total_level`` distinguishes an all-vendor total from a null vendor code. The cube runs on the
    vendor-day aggregates, so each trip is aggregated once rather than four times.
    """
    trips, vendors = read_trip_tables(spark, data_dir)
    vendor_trips = ops.join_vendors_weighted(
        ops.with_date(ops.with_distance(ops.filter_with_position_and_start(trips))),
        vendors,
    )
    daily_totals = vendor_trips.groupBy("vendor", "trip_date").agg(
        F.sum("n_pairs").alias("n_trips"),
        F.sum(col("distance_km") * col("n_pairs")).alias("total_km"),
        F.max("distance_km").alias("max_km"),
        F.sum(finite_or_null("cost") * col("n_pairs")).alias("total_cost"),
    )
    grouping_levels = lit(["vendor_day", "vendor", "day", "all"])
    totals = daily_totals.cube("vendor", "trip_date").agg(
        get(grouping_levels, grouping_id().cast("int")).alias("total_level"),
        F.sum("n_trips").alias("n_trips"),
        F.sum("total_km").alias("total_km"),
        F.max("max_km").alias("max_km"),
        F.sum("total_cost").alias("total_cost"),
    )
    return totals.select("total_level", *daily_totals.columns)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's peak number of concurrent trips and the time it was first reached.

    Duplicate trip or vendor rows are counted only once.
    """
    trips, vendors = read_trip_tables(spark, data_dir)
    intervals = trips.filter(col("end_ts") > col("start_ts")).select(
        "id", "start_ts", "end_ts"
    )
    peaks = peak_overlap(
        ops.join_vendors_distinct(intervals, vendors), ["vendor"], "start_ts", "end_ts"
    )
    return peaks.withColumnsRenamed({"n_intervals": "n_trips", "peak": "peak_trips"})
