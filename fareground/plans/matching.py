"""Joins between trips and vendor rows on trip id, and audits of match quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from fareground.frames import run_concurrently
from fareground.operators import trips as ops
from fareground.operators.joins import with_join_hint
from fareground.operators.sampling import SEED, sample_by_key
from fareground.operators.skew import Skew
from fareground.scratch import materialize, new_scratch_path
from fareground.sources.delimited import read_csv, write_csv
from fareground.sources.schemas import TABLES
from fareground.sources.tables import delivery_paths, read_trip_tables, stage


def first_vendor_rows(vendors: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` vendor rows with a non-null id, ordered by id and vendor, including duplicates."""
    return (
        vendors.filter(col("id").isNotNull())
        .orderBy("id", asc_nulls_last("vendor"))
        .limit(n)
    )


def fetch_vendor_trips(
    spark: SparkSession,
    trips_path: str,
    vendors_path: str,
    stage_path: str,
    n: int = 100,
    strategy: str = "auto",
) -> DataFrame:
    """Stage both CSV deliveries as Parquet under ``stage_path``, then join trips to the first ``n`` vendor rows.

    ``strategy`` is ``auto``, ``broadcast`` or ``merge``; ``merge`` uses a sort-merge join, so neither side is
    broadcast.
    """

    def stage_as_parquet(source: tuple[str, str]) -> DataFrame:
        name, path = source
        return stage(
            read_csv(spark, path, TABLES[name]), f"{stage_path}/{name}", replace=True
        )

    trips, vendors = run_concurrently(
        spark, stage_as_parquet, [("trips", trips_path), ("trip_vendors", vendors_path)]
    )
    selected_vendors = materialize(first_vendor_rows(vendors, n), "chosen-vendors")
    # Ids above the max selected id cannot match. Push this filter down to reduce the sort-merge shuffle.
    candidates = trips.filter(
        col("id") <= lit(selected_vendors.agg(F.max("id")).first()[0])
    )
    # Skew only matters for a sort-merge join; otherwise the small vendor side is broadcast.
    skew = (
        Skew.measure(candidates, selected_vendors, "id")
        if strategy == "merge"
        else Skew()
    )
    return ops.join_vendors(
        candidates, with_join_hint(selected_vendors, strategy), skew
    )


def limited_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the delivered trips to the first 100 vendor rows, letting Spark choose the join strategy."""
    return fetch_vendor_trips(
        spark, *delivery_paths(data_dir), new_scratch_path(spark, "staged")
    )


def limited_join_unreplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``limited_join`` as a sort-merge join, for cases where broadcasting is not allowed."""
    return fetch_vendor_trips(
        spark,
        *delivery_paths(data_dir),
        new_scratch_path(spark, "staged"),
        strategy="merge",
    )


def trips_with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips with usable coordinates to their vendor rows, returning one row per match."""
    trips, vendors = read_trip_tables(spark, data_dir)
    return ops.join_vendors(ops.located(trips), vendors)


def _count_rows_per_id(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Count rows per id in both tables by aggregating their union, which avoids join fan-out."""
    combined = trips.select("id", lit(True).alias("is_trip")).unionByName(
        vendors.withColumn("is_trip", lit(False)), allowMissingColumns=True
    )
    return combined.groupBy("id").agg(
        count_if("is_trip").alias("n_trip_rows"),
        count_if(~col("is_trip")).alias("n_vendor_rows"),
        (F.min("vendor") != F.max("vendor")).alias("vendors_differ"),
    )


def matched_trip_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Sample the same trip ids from both tables so that the samples can still be joined.

    Write the samples as CSV to ``trips`` and ``trip_vendors`` under ``output``, and return the row
    counts for each sampled id.
    """
    output = output or new_scratch_path(spark, "sample")
    trips, vendors = (
        sample_by_key(table, "id", share, seed)
        for table in read_trip_tables(spark, data_dir)
    )
    write_csv(trips, f"{output}/trips")
    write_csv(vendors, f"{output}/trip_vendors")
    return _count_rows_per_id(trips, vendors).drop("vendors_differ")


def vendor_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trip and vendor rows that a join on trip id would drop or duplicate, without running it."""
    n_trip_rows = col("n_trip_rows")
    n_vendor_rows = col("n_vendor_rows")
    status = (
        when(isnull("id"), "null_id")
        .when(n_vendor_rows == 0, "no_vendor_row")
        .when(n_trip_rows == 0, "no_trip")
        .when(col("vendors_differ"), "vendor_conflict")
        .when((n_trip_rows > 1) | (n_vendor_rows > 1), "repeated")
        .otherwise("one_to_one")
    )
    counts_per_id = _count_rows_per_id(*read_trip_tables(spark, data_dir))
    return counts_per_id.groupBy(status.alias("match_status")).agg(
        count("id").alias("n_ids"),
        F.sum(n_trip_rows).alias("n_trip_rows"),
        F.sum(n_vendor_rows).alias("n_vendor_rows"),
        F.sum(when(isnull("id"), 0).otherwise(n_trip_rows * n_vendor_rows)).alias(
            "n_joined_rows"
        ),
    )
