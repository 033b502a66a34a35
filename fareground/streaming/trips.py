"""Streaming jobs that incrementally update trip tables and reports.

Each ``stream_...`` function replays a data directory through its job and returns the final table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from fareground.frames import create_local_df, repartition_small_scan
from fareground.operators import trip_lines
from fareground.operators import trips as ops
from fareground.operators.aggregates import deduplicate_within_batches, top_per_group
from fareground.operators.skew import Skew
from fareground.scratch import materialize
from fareground.sources.schemas import TRIPS
from fareground.sources.tables import read_table, read_trip_tables
from fareground.streaming.replay import replay
from fareground.streaming.sinks import Output


def ingest_trips(lines: DataFrame, output: Output) -> list[StreamingQuery]:
    """Append deduplicated valid trips to ``trips`` and rejected lines, with the reason, to ``quarantine``.

    Deduplication compares parsed values and has no watermark, so a line resent with different quoting is
    dropped however late it arrives, while a correction adds a row. This needs one state entry per stored trip.
    The trailing cost field is optional.
    """
    parsed_df = trip_lines.parse_and_validate(lines, min_fields=len(TRIPS) - 1)
    # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
    valid_df = trip_lines.accepted(parsed_df).withColumn("cost", col("cost") + 0.0)
    new_trips = deduplicate_within_batches(valid_df).dropDuplicates()
    return [
        output.append(new_trips, "trips", large_state=True),
        output.append(trip_lines.get_rejected_lines(parsed_df), "quarantine"),
    ]


def track_hourly_centroid(trips: DataFrame, output: Output) -> list[StreamingQuery]:
    """Write the mean pickup position per hour of day to ``centroids`` after every micro-batch."""
    centroids = ops.pickup_centroids(ops.with_hour(ops.located(trips)), ["hour_of_day"])
    table = output.snapshots(trips.sparkSession, "centroids")
    return [output.each_batch(centroids, "centroids", table.write, mode="complete")]


def track_pickup_windows(
    trips: DataFrame,
    output: Output,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> list[StreamingQuery]:
    """Upsert pickup counts and centroids for sliding event-time windows into ``windows``.

    Each micro-batch updates only the affected windows, regardless of their age. State size grows
    with the time range covered, not with the number of trips.
    """
    windows = ops.pickup_centroids(
        ops.filter_with_position_and_start(trips), [window("start_ts", length, step)]
    )
    windows = windows.select(
        col("window.start").alias("window_start"), "n_trips", "avg_lat", "avg_lon"
    )
    table = output.snapshots(trips.sparkSession, "windows")

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        table.write(
            table.with_changes(updates_df, ["window_start"], batch_id), batch_id
        )

    return [output.each_batch(windows, "windows", upsert, mode="update")]


def track_longest_trips(
    trips: DataFrame, output: Output, vendors: DataFrame
) -> list[StreamingQuery]:
    """Maintain each vendor's longest trip in ``longest``, joining against the static table ``vendors``.

    The only state is the previous snapshot, which each micro-batch is merged with. The batch is first reduced to
    one trip per id and materialized, to limit join fan-out and let Spark broadcast small batches. Each batch scans
    ``vendors`` once; bucket that table by id (``stage_bucketed``) to avoid shuffling it for large batches.
    """
    table = output.snapshots(trips.sparkSession, "longest")

    def merge_longest_trips(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = materialize(ops.longest_per_id(batch_df), "contenders").join(
            vendors, "id"
        )
        candidates_df = candidates_df.select(
            "vendor", "id", "distance_km", "duration_s"
        )
        previous_df = table.read_before(batch_id)
        if previous_df is not None:
            candidates_df = candidates_df.unionByName(
                previous_df.withColumnRenamed("max_distance_km", "distance_km")
            )
        longest_df = top_per_group(
            candidates_df, ["vendor"], ops.longest_first_order(), 1
        ).drop("place")
        table.write(
            longest_df.withColumnRenamed("distance_km", "max_distance_km"), batch_id
        )

    metrics_df = ops.measured(trips).select("id", "distance_km", "duration_s")
    return [
        output.each_batch(metrics_df, "longest", merge_longest_trips, mode="append")
    ]


def match_trips_with_vendors(
    trips: DataFrame,
    vendors: DataFrame,
    output: Output,
    find_skew: Callable[[], Skew] = Skew,
) -> list[StreamingQuery]:
    """Join the stream of trips with valid positions to the vendor stream and append matches to ``pairs``.

    Either side may arrive arbitrarily late, so both are kept in state indefinitely. Hot keys returned by
    ``find_skew()`` are salted across state partitions. State cannot be repartitioned, so ``find_skew`` is
    called only on the first run and its result is stored with the checkpoint.
    """
    spark = trips.sparkSession
    salting_table = output.snapshots(spark, "checkpoints/salting")
    if not salting_table.next_version():
        salting_table.write(
            create_local_df(spark, [(find_skew().to_json(),)], "skew string"), 0
        )
    skew = Skew.from_json(salting_table.read().first().skew)
    joined_df = ops.join_vendors(
        ops.located(trips).drop(*ops.COORDINATES), vendors, skew
    )
    return [output.append(joined_df, "pairs", large_state=True)]


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw trip lines as a stream and return the deduplicated valid trips."""
    output = replay(
        ingest_trips, repartition_small_scan(read_table(spark, data_dir, "trip_lines"))
    )
    return output.appended(spark, "trips")


def stream_hourly_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pickup position per hour of day over a stream of trips."""
    return (
        replay(track_hourly_centroid, read_table(spark, data_dir, "trips"))
        .snapshots(spark, "centroids")
        .read()
    )


def stream_pickup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups in one-hour windows sliding every 15 minutes, including late-arriving trips."""
    return (
        replay(track_pickup_windows, read_table(spark, data_dir, "trips"))
        .snapshots(spark, "windows")
        .read()
    )


def stream_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's longest trip over a stream of trips."""
    trips, vendors = read_trip_tables(spark, data_dir)
    return (
        replay(partial(track_longest_trips, vendors=vendors), trips)
        .snapshots(spark, "longest")
        .read()
    )


def stream_trip_vendor_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trips to vendor rows with a stream-stream join, regardless of arrival order."""
    trips, vendors = read_trip_tables(spark, data_dir)
    job = partial(
        match_trips_with_vendors, find_skew=partial(Skew.measure, trips, vendors, "id")
    )
    return replay(job, trips, vendors).appended(spark, "pairs")
