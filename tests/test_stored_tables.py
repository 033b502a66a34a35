"""Tests for the tables written by loading and maintenance jobs, including interrupted runs and reruns."""

import pytest

from fareground.frames import create_local_df
from fareground.operators import trip_lines
from fareground.plans import cleaning, features, loading, maintenance, matching
from fareground.sources.delimited import read_csv
from fareground.sources.schemas import TRIPS, VENDORS
from fareground.sources.snapshots import SnapshotTable
from tests.support import (
    as_lines,
    assert_same_rows,
    query,
    session_settings,
    interrupt_writes,
    trip,
    trip_line,
    write_parquet_file,
    write_tables,
    write_text,
)


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    lines = [
        trip_line("1", cost=None),
        "",
        trip_line("2", pickup=(0, 40)),
        trip_line("3").rsplit(",", 1)[0],
    ]
    paths = (
        write_text(tmp_path / "trips.csv", lines),
        str(tmp_path / "good"),
        str(tmp_path / "bad"),
    )
    quarantine_df = loading.validate_trips(spark, *paths).select(
        "line_id", "line", "reason"
    )
    reasons = ["empty", "zero_coordinate", "too_few_fields"]
    assert sorted(quarantine_df.collect()) == list(zip([2, 3, 4], lines[1:], reasons))
    assert spark.read.parquet(paths[1]).collect() == [trip("1", cost=None)]


def test_validation_fails_on_line_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trip_lines, "accepted", lambda df: df.limit(0))
    input_path = write_text(tmp_path / "trips.csv", [trip_line()])
    with pytest.raises(RuntimeError, match="1 lines were delivered, but 0"):
        loading.validate_trips(
            spark, input_path, str(tmp_path / "good"), str(tmp_path / "bad")
        )


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    initial_rows = [
        trip("same"),
        trip("same"),
        trip("fixed"),
        trip("fixed", cost=1.0),
        trip(None),
    ]
    initial = write_parquet_file(tmp_path / "trips.parquet", initial_rows, TRIPS)
    target = str(tmp_path / "table")
    first_csv = write_text(
        tmp_path / "1.csv",
        [trip_line("fixed", cost=2.0), trip_line("fixed", cost=3.0), "same,cut"],
    )
    second_csv = write_text(
        tmp_path / "2.csv", [trip_line("new"), trip_line("fixed", cost=4.0)]
    )
    unchanged_rows = [(*trip(trip_id), "kept") for trip_id in ("same", "same", None)]

    expected_first = [*unchanged_rows, (*trip("fixed", cost=3.0), "updated")]
    assert_same_rows(
        maintenance.merge_deliveries(spark, first_csv, target, initial).collect(),
        expected_first,
    )
    with interrupt_writes("table"), pytest.raises(InterruptedError):
        maintenance.merge_deliveries(spark, second_csv, target, initial)
    assert_same_rows(SnapshotTable(spark, target).read().collect(), expected_first)

    expected_second = [
        *unchanged_rows,
        (*trip("fixed", cost=4.0), "updated"),
        (*trip("new"), "inserted"),
    ]
    for _ in range(2):
        assert_same_rows(
            maintenance.merge_deliveries(spark, second_csv, target, initial).collect(),
            expected_second,
        )


@pytest.mark.parametrize("stopped_table", ["files", "centroids"])
def test_centroid_update_counts_each_file_exactly_once(spark, tmp_path, stopped_table):
    def run_update():
        centroids_df = maintenance.update_centroid_table(
            spark, str(tmp_path / "inbox"), str(tmp_path / "table")
        )
        return sorted(row[1:4] for row in centroids_df.collect())

    write_text(tmp_path / "inbox/week 2.csv", [trip_line(pickup=(-74.0, 40.0))] * 2)
    assert run_update() == [(8, 2, 40.0)]
    write_text(
        tmp_path / "inbox/week 1.csv",
        [trip_line(pickup=(-74.0, 43.0)), trip_line(start="2015-03-01 09:00:00")],
    )
    with interrupt_writes(stopped_table), pytest.raises(InterruptedError):
        run_update()
    assert run_update() == run_update() == [(8, 3, 41.0), (9, 1, 40.0)]


def test_centroid_update_processes_all_files_in_multiple_batches(spark, tmp_path):
    for week in range(3):
        write_text(tmp_path / f"inbox/week {week}.csv", [trip_line()])
    df = maintenance.update_centroid_table(
        spark, str(tmp_path / "inbox"), str(tmp_path / "table"), files_per_step=2
    )
    assert [row.n_trips for row in df.collect()] == [3]


def test_cleaning_writes_rejected_records_with_reason(spark, tmp_path):
    trips = [
        trip("twice"),
        trip("twice"),
        trip("differs"),
        trip("differs", cost=1.0),
        trip(None),
        trip(seconds=-1),
    ]
    lines = as_lines([trip_line("zero", pickup=(0, 40)), "cut,off"])
    data_dir = write_tables(tmp_path, trips=trips, trip_lines=lines)
    output_dir = str(tmp_path / "clean")
    for _ in range(2):
        assert [
            row.id
            for row in cleaning.clean_trip_table(spark, data_dir, output_dir).collect()
        ] == ["twice"]
    rejected = [
        *[("differs", "conflicting_rows")] * 2,
        (None, "no_id"),
        ("1", "ends_before_start"),
    ]
    rows, lines = (
        spark.read.parquet(f"{output_dir}/rejected_{name}")
        for name in ("rows", "lines")
    )
    assert_same_rows(
        rows.select("id", "reason").collect(), [*rejected, ("zero", "off_the_map")]
    )
    assert lines.select("line", "reason").collect() == [("cut,off", "too_few_fields")]


def test_date_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def write_trips(*trips):
        maintenance.write_date_partitions(
            create_local_df(spark, trips, TRIPS.toDDL()), str(tmp_path)
        )

    write_trips(
        trip("a", "2015-03-07 23:59:59"),
        trip("b", "2015-03-08 02:30:00"),
        trip("c", None),
    )
    other_partition_files = {
        file for file in tmp_path.glob("*/*.parquet") if "03-08" not in file.parent.name
    }
    write_trips(trip("d", "2015-03-08 00:00:00"))
    assert len(other_partition_files) == 2 and other_partition_files < set(
        tmp_path.glob("*/*.parquet")
    )
    rows = maintenance.read_date_partitions(spark, str(tmp_path)).collect()
    assert {row.id: str(row.trip_date) for row in rows} == {
        "a": "2015-03-07",
        "d": "2015-03-08",
        "c": "None",
    }


def test_sample_files_contain_all_rows_for_sampled_ids(spark, sample_dir, tmp_path):
    sampled_ids_df = matching.matched_trip_sample(spark, sample_dir, str(tmp_path))
    for name, schema in (("trips", TRIPS), ("trip_vendors", VENDORS)):
        expected_df = spark.read.parquet(f"{sample_dir}/{name}.parquet").join(
            sampled_ids_df, "id", "left_semi"
        )
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), schema).collect(),
            expected_df.collect(),
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_samples_ten_percent_of_ids_with_all_their_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql = """
        SELECT id, count(*) FILTER (is_trip), count(*) FILTER (NOT is_trip)
        FROM (SELECT id, true AS is_trip FROM trips UNION ALL SELECT id, false FROM trip_vendors)
        WHERE id IS NOT NULL GROUP BY id"""
    all_id_counts = set(query(data_dir, reference_sql)[0])
    sampled_id_counts = set(matching.matched_trip_sample(spark, data_dir).collect())
    assert sampled_id_counts <= all_id_counts
    assert (
        abs(len(sampled_id_counts) - len(all_id_counts) / 10)
        <= 1 + 1.5 * len(all_id_counts) ** 0.5
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert (
            set(matching.matched_trip_sample(spark, data_dir).collect())
            == sampled_id_counts
        )
    assert (
        set(matching.matched_trip_sample(spark, data_dir, share=1.0).collect())
        == all_id_counts
    )


def test_saved_test_set_is_deduplicated_and_disjoint_from_train_set(
    spark, awkward_dir, tmp_path
):
    result_df = features.holdout_except_train(spark, awkward_dir, str(tmp_path))
    train_df, test_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("train", "test")
    )
    assert (
        train_df.dtypes
        == test_df.dtypes
        == [("label", "string"), ("features", "vector")]
    )
    assert (
        0 < result_df.count() == test_df.count() == test_df.subtract(train_df).count()
    )
