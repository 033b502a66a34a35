"""Tests for streaming restarts, mid-batch failures and late-arriving data. All rows are synthetic."""

import itertools
import math
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fareground.operators.skew import Skew
from fareground.plans.classification import train_classifier
from fareground.plans.corpus import load_documents
from fareground.sources.schemas import COMPLAINTS, TRIPS, VENDORS
from fareground.streaming import complaints, follow, trips
from fareground.streaming.inbox import read_line_stream, read_parquet_stream
from fareground.streaming.sinks import Output, await_all
from tests.support import (
    assert_same_rows,
    scans_of,
    interrupt_writes,
    trip,
    trip_line,
    write_parquet_file,
    write_tables,
    write_text,
)


class FileStreamSource:
    """A streaming input directory, read as Parquet if a schema is given and as text otherwise."""

    def __init__(self, spark, input_dir, schema=None):
        input_dir.mkdir()
        self.folder = input_dir
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = (
            read_parquet_stream(spark, str(input_dir), schema)
            if schema
            else read_line_stream(spark, str(input_dir))
        )

    def deliver(self, *rows):
        temp_file = self.folder / ".arriving"
        if self.schema:
            write_parquet_file(temp_file, rows, self.schema)
        else:
            write_text(temp_file, rows)
        temp_file.rename(self.folder / f"delivery-{next(self.numbers)}")


@pytest.fixture
def output(tmp_path):
    return Output(str(tmp_path / "output"), state_partitions=2)


def test_ingest_deduplicates_trips_across_restarts(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path / "inbox")
    source.deliver(trip_line("1"), trip_line("1"), trip_line("2", cost=None), "junk")
    await_all(trips.ingest_trips(source.stream, output))
    quoted_duplicate = ",".join(f'"{field}"' for field in trip_line("1").split(","))
    source.deliver(
        quoted_duplicate,
        trip_line("2").rsplit(",", 1)[0],
        trip_line("1", cost=1.0),
        "junk",
    )
    for _ in range(2):
        await_all(trips.ingest_trips(source.stream, output))

    stored_rows = spark.read.parquet(output.table_path("trips")).collect()
    assert_same_rows(
        stored_rows, [trip("1"), trip("1", cost=1.0), trip("2", cost=None)]
    )
    quarantine_df = spark.read.parquet(output.table_path("quarantine"))
    assert (
        quarantine_df.select("line", "reason").collect()
        == [("junk", "too_few_fields")] * 2
    )


def test_deduplication_treats_negative_zero_cost_as_zero(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path / "inbox")
    source.deliver(trip_line(cost="0.00"), trip_line(cost="-0.00"))
    await_all(trips.ingest_trips(source.stream, output))
    assert output.appended(spark, "trips").collect() == [trip(cost=0.0)]


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    ("job", "name", "n_rows"),
    [
        (trips.track_hourly_centroid, "centroids", 1),
        (trips.track_pickup_windows, "windows", 4),
    ],
)
def test_replayed_batch_counts_late_trip_exactly_once(
    spark, tmp_path, output, job, name, n_rows, committed
):
    def read_snapshot():
        return sorted(
            output.snapshots(spark, name).read().select("n_trips", "avg_lat").collect()
        )

    source = FileStreamSource(spark, tmp_path / "inbox", TRIPS)
    source.deliver(trip(start="2015-01-01 08:00:00"), trip(start="2015-03-31 20:00:00"))
    await_all(job(source.stream, output))
    assert read_snapshot() == [(1, 40.0)] * 2 * n_rows

    source.deliver(trip(start="2015-01-01 08:14:59", pickup=(-74.0, 42.0)))
    with interrupt_writes(name, committed), pytest.raises(StreamingQueryException):
        await_all(job(source.stream, output))
    await_all(job(source.stream, output))
    assert read_snapshot() == [(1, 40.0)] * n_rows + [(2, 41.0)] * n_rows


def test_longest_trip_is_replaced_only_by_longer_trip(spark, tmp_path, output):
    vendors_df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", None), ("d", 2), ("e", 2)], VENDORS
    )
    job = partial(trips.track_longest_trips, output=output, vendors=vendors_df)
    source = FileStreamSource(spark, tmp_path / "inbox", TRIPS)
    source.deliver(trip("a"), trip("c"), trip("d"))
    await_all(job(source.stream))
    source.deliver(trip("b", dropoff=(-74.0, 41.0)), trip("e", dropoff=(-74.0, 40.01)))
    with interrupt_writes("longest"), pytest.raises(StreamingQueryException):
        await_all(job(source.stream))
    await_all(job(source.stream))
    longest_rows = output.snapshots(spark, "longest").read().collect()
    assert {row.vendor: row.id for row in longest_rows} == {1: "b", None: "c", 2: "d"}


def test_stream_join_keeps_state_for_both_sides_across_restarts(
    spark, tmp_path, output
):
    trip_source = FileStreamSource(spark, tmp_path / "trips", TRIPS)
    vendor_source = FileStreamSource(spark, tmp_path / "vendors", VENDORS)

    # Restarts must reuse the initial salting, or new rows would miss their matches buffered in the state store.
    skews = [Skew(), Skew(left={"hot": 3}, right={"hot": 2})]

    def run_join():
        await_all(
            trips.match_trips_with_vendors(
                trip_source.stream, vendor_source.stream, output, skews.pop
            )
        )
        return sorted(
            spark.read.parquet(output.table_path("pairs"))
            .select("id", "vendor")
            .collect()
        )

    trip_source.deliver(trip("early"), trip("hot"), trip("hot", cost=1.0), trip(None))
    vendor_source.deliver(("late", 2), ("hot", 3), (None, 4))
    assert run_join() == [("hot", 3)] * 2
    trip_source.deliver(trip("late", "1999-01-01 00:00:00"), trip("hot"))
    vendor_source.deliver(("early", 1), ("hot", 3))
    assert run_join() == [("early", 1), *[("hot", 3)] * 6, ("late", 2)]


def test_micro_batch_scans_vendors_once(spark, tmp_path):
    write_parquet_file(tmp_path / "inbox/1", [trip("1")] * 600, TRIPS)
    vendors_path = write_parquet_file(
        tmp_path / "vendors.parquet", [("1", 7)] * 600, VENDORS
    )
    with scans_of(spark, vendors_path) as scans:
        follow.follow_longest_trips(
            spark, str(tmp_path / "inbox"), vendors_path, str(tmp_path / "output")
        )
    assert len(scans) == 1


def test_stream_join_distributes_hot_key_across_state_partitions(spark, tmp_path):
    write_parquet_file(tmp_path / "trips/1", [trip("hot")] * 1500, TRIPS)
    write_parquet_file(tmp_path / "vendors/1", [("hot", 7)] * 40, VENDORS)
    pairs_df = follow.follow_vendor_matches(
        spark, *(str(tmp_path / name) for name in ("trips", "vendors", "output"))
    )
    pairs_per_task = [
        n_pairs
        for _, n_pairs in pairs_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(pairs_per_task) == 60_000 and max(pairs_per_task) <= 30_000


def test_term_entering_vocabulary_includes_counts_from_earlier_batches(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path / "inbox", COMPLAINTS)

    def update_vocabulary():
        await_all(complaints.track_vocabulary(source.stream, output, ["the"], size=2))
        return output.snapshots(spark, "vocabulary").read().collect()

    source.deliver((1, "2015", "a", "the loan loan loan loan fee fee zebra"))
    assert_same_rows(
        update_vocabulary(), [(0, "loan", 4, 1, 0.0), (1, "fee", 2, 1, 0.0)]
    )
    source.deliver((2, "2015", None, "zebra zebra"))
    with interrupt_writes("leading_terms", committed=True), pytest.raises(
        StreamingQueryException
    ):
        update_vocabulary()
    assert_same_rows(
        update_vocabulary(),
        [(0, "loan", 4, 1, math.log(2)), (1, "zebra", 3, 1, math.log(2))],
    )


def test_running_query_classifies_complaints_as_files_arrive(spark, tmp_path):
    training_rows = [
        (1, "2015", "Loan", "mortgage escrow"),
        (2, "2015", "Card", "purchase rewards"),
    ]
    classifier = train_classifier(
        load_documents(spark, write_tables(tmp_path / "data", complaints=training_rows))
    )
    source = FileStreamSource(spark, tmp_path / "inbox")
    output = Output(str(tmp_path / "output"), interval="100 milliseconds")
    lines = ["2016,Card,my mortgage", "2016,,REWARDS rewards", "2016,Loan,unheard of"]
    (query,) = complaints.route_complaints(source.stream, output, classifier)
    try:
        for line in [*lines, "no record"]:
            source.deliver(line)
            query.processAllAvailable()
    finally:
        query.stop()
    predictions = (
        spark.read.parquet(output.table_path("predictions")).drop("file_name").collect()
    )
    expected = [("card", 1, "loan"), ("", 2, "card"), ("loan", 0, None)]
    assert_same_rows(predictions, [(line, *row) for line, row in zip(lines, expected)])


def test_starting_job_preserves_session_config(spark, tmp_path, output):
    original_conf = spark.conf.getAll
    await_all(
        trips.ingest_trips(FileStreamSource(spark, tmp_path / "inbox").stream, output)
    )
    assert spark.conf.getAll == original_conf


def test_all_follow_jobs_stream_from_input_directories(spark, tmp_path):
    complaint_rows = [
        (1, "2015", "Loan", "mortgage escrow"),
        (2, "2015", "Card", "the rewards"),
    ]
    data_dir = write_tables(
        tmp_path / "data", complaints=complaint_rows, stop_words=[("the",)]
    )
    (
        trips_dir,
        vendors_dir,
        complaints_dir,
        trip_lines_dir,
        complaint_lines_dir,
        model_dir,
    ) = (str(tmp_path / name) for name in "abcdef")
    write_parquet_file(f"{trips_dir}/1", [trip("1"), trip("2")], TRIPS)
    write_parquet_file(f"{vendors_dir}/1", [("1", 7)], VENDORS)
    write_parquet_file(f"{complaints_dir}/1", complaint_rows, COMPLAINTS)
    write_text(f"{trip_lines_dir}/1", [trip_line()] * 2)
    write_text(f"{complaint_lines_dir}/1", ["2016,,escrow"])
    train_classifier(load_documents(spark, data_dir)).save(spark, model_dir)

    for job, inputs, n_rows in [
        (follow.follow_trip_lines, [trip_lines_dir], 1),
        (follow.follow_hourly_centroid, [trips_dir], 1),
        (follow.follow_pickup_windows, [trips_dir], 4),
        (follow.follow_longest_trips, [trips_dir, vendors_dir], 1),
        (follow.follow_vendor_matches, [trips_dir, vendors_dir], 1),
        (follow.follow_vocabulary, [complaints_dir, data_dir], 3),
        (follow.follow_complaint_lines, [complaint_lines_dir, model_dir], 1),
    ]:
        assert job(spark, *inputs, str(tmp_path / job.__name__)).count() == n_rows
