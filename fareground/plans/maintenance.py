"""Maintenance of persistent tables: upserts, incremental updates and partition overwrites."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    max_by,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StructField, StructType

from fareground.frames import create_local_df, repartition_small_scan
from fareground.operators import trips as ops
from fareground.operators.aggregates import grouped_mean
from fareground.operators.skew import Skew, salted_join
from fareground.operators.trip_lines import is_complete
from fareground.scratch import materialize, new_scratch_path
from fareground.sources.delimited import parse_csv
from fareground.sources.lines import list_files, read_lines, read_numbered_lines
from fareground.sources.schemas import TRIPS
from fareground.sources.snapshots import SnapshotTable
from fareground.sources.tables import (
    read_parquet,
    read_table,
    stage,
    stage_bucketed,
    table_path,
)

# Limit the batch size, since each batch's file names become a filter in its query plan.
FILES_PER_STEP = 10_000

# 2 ** 15 registers: at most 32 kB per sketch, and a standard error of 0.6 percent.
_SKETCH_BITS = 15


def merge_deliveries(
    spark: SparkSession, trips_path: str, table: str, initial_trips: str | None = None
) -> DataFrame:
    """Upsert a trip CSV delivery into the versioned ``table`` and return the new snapshot.

    A new table is initialized from the Parquet table ``initial_trips``, or starts empty. The last complete
    line for each id replaces all existing rows with that id. ``origin`` is a row's status relative to the
    initial trips: ``kept``, ``updated`` or ``inserted``. The merge is idempotent, and the previous snapshot
    remains readable throughout.
    """
    snapshots = SnapshotTable(spark, table)
    version = snapshots.next_version()
    existing_trips = snapshots.read_before(version)
    if existing_trips is None:
        initial_df = (
            read_parquet(spark, initial_trips, TRIPS)
            if initial_trips
            else spark.createDataFrame([], TRIPS)
        )
        existing_trips = initial_df.withColumn("origin", lit("kept"))

    lines = parse_csv(
        repartition_small_scan(read_numbered_lines(spark, trips_path)),
        TRIPS,
        keep=["line_id"],
    ).filter(is_complete())
    latest_trips = lines.groupBy("id").agg(
        *[max_by(name, "line_id").alias(name) for name in TRIPS.names[1:]]
    )
    snapshots.write(
        _upsert_trips(existing_trips, materialize(latest_trips, "delivered")), version
    )
    return snapshots.read()


def _upsert_trips(existing_trips: DataFrame, incoming_trips: DataFrame) -> DataFrame:
    incoming_ids = incoming_trips.select("id")
    skew = Skew.measure(existing_trips, incoming_ids, "id")
    # Most incoming trips are inserts. Matching on the id column first usually yields few enough ids
    # to broadcast, so the full existing rows can be copied without a shuffle.
    matched_rows = salted_join(
        existing_trips.select("id", "origin"), incoming_ids, "id", skew, "left_semi"
    )
    origin = when(bool_and(col("origin") == "inserted"), "inserted").otherwise(
        "updated"
    )
    matched_ids = materialize(
        matched_rows.groupBy("id").agg(origin.alias("origin")), "corrected"
    )
    upserts = incoming_trips.join(matched_ids, "id", "left").fillna(
        {"origin": "inserted"}
    )
    return salted_join(
        existing_trips, matched_ids.select("id"), "id", skew, "left_anti"
    ).unionByName(upserts)


def upsert_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into a copy of the stored trips and return the result."""
    delivery_path = table_path(data_dir, "trip_lines")
    initial_path = table_path(data_dir, "trips")
    return merge_deliveries(
        spark, delivery_path, new_scratch_path(spark, "merged-trips"), initial_path
    )


def update_centroid_table(
    spark: SparkSession,
    trips_path: str,
    table: str,
    last_file: str | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Merge unprocessed trip files into ``table`` and return its updated centroids per date and hour.

    If ``last_file`` is set, files whose names sort after it are skipped. Delivered files must be immutable.
    Files are processed in batches. Each batch writes the processed-file manifest and then the summary under
    the same version. The summary write commits the batch, so a batch that fails earlier has no effect.
    """
    summaries = SnapshotTable(spark, f"{table}/centroids")
    manifest = SnapshotTable(spark, f"{table}/files")
    available_files = list_files(spark, trips_path)
    if last_file is not None:
        available_files = available_files.filter(col("file_name") <= last_file)
    while True:
        version = summaries.next_version()
        summary = summaries.read_before(version)
        processed = manifest.read_before(version)
        pending = (
            available_files
            if processed is None
            else available_files.join(processed, "file_name", "left_anti")
        )
        new_files = pending.orderBy("file_name").take(files_per_step)
        if summary is not None and not new_files:
            return summary
        batch_df = create_local_df(spark, new_files, "file_name string")
        manifest.write(
            (batch_df if processed is None else batch_df.unionByName(processed)).hint(
                "rebalance"
            ),
            version,
        )
        lines = read_lines(
            spark, trips_path, files=[row.file_name for row in new_files]
        )
        summaries.write(_merge_centroids(summary, lines), version)


def _merge_centroids(summary: DataFrame | None, lines: DataFrame) -> DataFrame:
    keys = ["trip_date", "hour_of_day"]
    means = {"avg_lat": "avg_lat", "avg_lon": "avg_lon"}
    centroids = ops.pickup_centroids(
        ops.with_hour(
            ops.with_date(ops.filter_with_position_and_start(parse_csv(lines, TRIPS)))
        ),
        keys,
    )
    return (
        centroids
        if summary is None
        else grouped_mean(centroids.unionByName(summary), keys, means, "n_trips")
    )


def incremental_centroid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pickup centroids per date and hour from the first file, then add the rest incrementally."""
    delivery_path = table_path(data_dir, "trip_lines")
    table = new_scratch_path(spark, "centroid-table")
    update_centroid_table(
        spark,
        delivery_path,
        table,
        list_files(spark, delivery_path).agg(F.min("file_name")).first()[0],
    )
    return update_centroid_table(spark, delivery_path, table)


def write_date_partitions(trips: DataFrame, store: str) -> None:
    """Write trips partitioned by pickup date, overwriting only the partitions present in ``trips``.

    Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
    """
    writer = (
        ops.with_date(trips)
        .hint("rebalance", "trip_date")
        .write.partitionBy("trip_date")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store)


def read_date_partitions(spark: SparkSession, store: str) -> DataFrame:
    """Read a table written by ``write_date_partitions``. Filters on ``trip_date`` prune partitions."""
    return read_parquet(
        spark, store, StructType([*TRIPS, StructField("trip_date", DateType())])
    )


def store_trips_by_day(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write trips partitioned by pickup date, overwrite the latest partition, and summarize each partition."""
    store = store or new_scratch_path(spark, "trips-by-day")
    trips = read_table(spark, data_dir, "trips")
    write_date_partitions(trips, store)
    latest_day_start = trips.agg(
        F.max("start_ts").cast("date").cast("timestamp_ntz")
    ).scalar()
    write_date_partitions(trips.filter(col("start_ts") >= latest_day_start), store)
    return (
        read_date_partitions(spark, store)
        .groupBy("trip_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_ids"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
        )
    )


def bucketed_longest_trip(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    prefix: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket both trip tables by id and find each vendor's longest trip with a shuffle-free join.

    The data is shuffled once on write, so later queries can reuse the catalog tables ``PREFIX_trips`` and
    ``PREFIX_trip_vendors``. ``buckets`` defaults to the number of cores in the cluster.
    """
    store, prefix = (
        store or new_scratch_path(spark, "buckets"),
        prefix or f"bucketed_{uuid.uuid4().hex}",
    )
    buckets = buckets or spark.sparkContext.defaultParallelism
    trips, vendors = (
        stage_bucketed(
            read_table(spark, data_dir, name),
            f"{prefix}_{name}",
            f"{store}/{name}",
            "id",
            buckets,
        )
        for name in ("trips", "trip_vendors")
    )
    return ops.join_longest_per_vendor(ops.measured(trips), vendors)


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and HyperLogLog sketches of trip ``ids`` and pickup ``points`` per ``trip_date``."""
    # Hash ids first because the sketch ignores empty strings.
    hashed_id = when(isnotnull("id"), xxhash64("id"))
    return (
        ops.with_date(ops.filter_with_position_and_start(trips))
        .groupBy("trip_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(hashed_id, _SKETCH_BITS).alias("ids"),
            hll_sketch_agg(xxhash64(*ops.PICKUP), _SKETCH_BITS).alias("points"),
        )
    )


def estimate_distinct_per_period(
    sketches: DataFrame, kind: str, period_start: Column
) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per period; a value seen on several days counts once."""
    return sketches.groupBy(
        lit(kind).alias("period_kind"), period_start.alias("period_start")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
        hll_sketch_estimate(hll_union_agg("points")).alias("approx_points"),
    )


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write daily sketches to ``store`` and estimate distinct trip ids and pickup points per day and month."""
    sketches = stage(
        build_daily_sketches(read_table(spark, data_dir, "trips")),
        store or new_scratch_path(spark, "sketches"),
    )
    daily_estimates = estimate_distinct_per_period(sketches, "day", col("trip_date"))
    return daily_estimates.unionByName(
        estimate_distinct_per_period(sketches, "month", trunc("trip_date", "month"))
    )
