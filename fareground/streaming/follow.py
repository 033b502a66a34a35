"""CLI entry points that run the streaming jobs on live input directories.

Each takes a directory to watch and an ``output`` directory. With a trigger ``interval`` such as ``"1 minute"``
it runs until stopped. Without one it processes all available files and returns the current table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareground.operators.classifier import TextClassifier
from fareground.operators.skew import Skew
from fareground.sources.schemas import COMPLAINTS, TRIPS, VENDORS
from fareground.sources.tables import read_parquet, read_stop_words
from fareground.streaming import complaints, trips
from fareground.streaming.inbox import read_line_stream, read_parquet_stream
from fareground.streaming.sinks import Output, await_all

_SALTS_PER_EXPECTED_ID = 16


def follow_trip_lines(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Ingest trip CSV files from ``inbox``, deduplicating resent trips."""
    sink = Output(output, interval)
    await_all(trips.ingest_trips(read_line_stream(spark, inbox), sink))
    return sink.appended(spark, "trips")


def follow_hourly_centroid(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Update the hourly centroids as Parquet trip files arrive in ``inbox``."""
    sink = Output(output, interval)
    await_all(
        trips.track_hourly_centroid(read_parquet_stream(spark, inbox, TRIPS), sink)
    )
    return sink.snapshots(spark, "centroids").read()


def follow_pickup_windows(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Update the sliding pickup windows as Parquet trip files arrive in ``inbox``."""
    sink = Output(output, interval)
    await_all(
        trips.track_pickup_windows(read_parquet_stream(spark, inbox, TRIPS), sink)
    )
    return sink.snapshots(spark, "windows").read()


def follow_longest_trips(
    spark: SparkSession,
    inbox: str,
    vendors_table: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the longest trips per vendor as Parquet trip files arrive in ``inbox``."""
    sink = Output(output, interval)
    vendors = read_parquet(spark, vendors_table, VENDORS)
    await_all(
        trips.track_longest_trips(
            read_parquet_stream(spark, inbox, TRIPS), sink, vendors
        )
    )
    return sink.snapshots(spark, "longest").read()


def follow_vendor_matches(
    spark: SparkSession,
    trip_inbox: str,
    vendor_inbox: str,
    output: str,
    interval: str | None = None,
    hot_ids: Sequence[str] = (),
) -> DataFrame:
    """Join the Parquet trip and vendor streams from two input directories, regardless of arrival order.

    The first run fixes which ids are salted across state partitions: the hot keys in the data available
    at that point, plus the ``hot_ids`` that are expected to become skewed.
    """
    sink = Output(output, interval)
    sources = [(trip_inbox, TRIPS), (vendor_inbox, VENDORS)]

    def detect_skew() -> Skew:
        existing_dfs = [
            spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
            for path, schema in sources
        ]
        measured = Skew.measure(*existing_dfs, "id")
        expected = dict.fromkeys(hot_ids, _SALTS_PER_EXPECTED_ID)
        return Skew(expected | measured.left, expected | measured.right)

    await_all(
        trips.match_trips_with_vendors(
            *[read_parquet_stream(spark, *source) for source in sources],
            sink,
            detect_skew
        )
    )
    return sink.appended(spark, "pairs")


def follow_vocabulary(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the vocabulary as Parquet complaint files arrive in ``inbox``, using the stop words in ``data_dir``."""
    sink = Output(output, interval)
    stop_words = read_stop_words(spark, data_dir)
    await_all(
        complaints.track_vocabulary(
            read_parquet_stream(spark, inbox, COMPLAINTS), sink, stop_words
        )
    )
    return sink.snapshots(spark, "vocabulary").read()


def follow_complaint_lines(
    spark: SparkSession,
    inbox: str,
    model_path: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Predict the product of each complaint line arriving in ``inbox`` using a saved classifier."""
    sink = Output(output, interval)
    classifier = TextClassifier.load(spark, model_path)
    await_all(
        complaints.route_complaints(read_line_stream(spark, inbox), sink, classifier)
    )
    return sink.appended(spark, "predictions")
