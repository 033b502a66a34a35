"""Tests for text file sources, line archives, snapshot tables and the scratch directory."""

import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from fareground.frames import collect_bounded, create_local_df, repartition_small_scan
from fareground.plans import (
    centroids,
    centroids_sql,
    loading,
    loading_sql,
    longest_trips,
    longest_trips_sql,
)
from fareground.scratch import materialize, get_checkpoint_dir
from fareground.sources.delimited import parse_csv, read_csv, read_plain
from fareground.sources.lines import list_files, read_lines, read_numbered_lines
from fareground.sources.schemas import COMPLAINT_FIELDS, TRIPS, VENDORS
from fareground.sources.snapshots import SnapshotTable
from fareground.sources.tables import stage, table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query,
    session_settings,
    trip_line,
    unpack_lines,
    write_text,
)


@pytest.mark.parametrize("reader", [read_plain, read_csv])
@pytest.mark.parametrize(
    ("name", "schema"), [("trip_lines", TRIPS), ("vendor_lines", VENDORS)]
)
def test_text_files_and_line_archive_return_same_rows(
    spark, awkward_dir, tmp_path, reader, name, schema
):
    text_df = reader(spark, unpack_lines(awkward_dir, name, tmp_path), schema)
    assert text_df.schema == schema
    assert_same_rows(
        text_df.collect(),
        reader(spark, table_path(awkward_dir, name), schema).collect(),
    )


def test_csv_round_trip_preserves_arbitrary_text(spark):
    # Generate random fields from characters that CSV parsers treat specially.
    rng, alphabet = random.Random(9), 'a ,""\n\r\t\\\0#\ufeff\uffff\U0001f695'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(5000)
    ]
    records.append(["wide"] * 30_000)

    def encode_field(field):
        needs_quotes = set(field) & set(',"\n') or rng.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    lines_df = create_local_df(
        spark,
        [(",".join(map(encode_field, record)),) for record in records],
        "line string",
    )
    expected = [tuple(field or None for field in record[:3]) for record in records]
    assert parse_csv(lines_df, COMPLAINT_FIELDS).collect() == expected


def test_jobs_accept_raw_text_files(spark, sample_dir, tmp_path):
    trips, vendors = (
        unpack_lines(sample_dir, name, tmp_path / name)
        for name in ("trip_lines", "vendor_lines")
    )
    results = {
        centroids_sql.CENTROID_FROM_TEXT: centroids.centroid_from_text(spark, trips),
        centroids_sql.CENTROID_WITH_VENDOR: centroids.centroid_from_csv(
            spark, trips, vendors
        ),
        longest_trips_sql.LONGEST_FROM_TEXT: longest_trips.longest_from_text(
            spark, trips, vendors
        ),
        longest_trips_sql.LONGEST_FROM_CSV: longest_trips.longest_from_csv(
            spark, trips, vendors
        ),
    }
    for reference_sql, result_df in results.items():
        assert_matches_sql(result_df, sample_dir, reference_sql)


def test_quoted_records_can_span_file_splits(spark, awkward_dir, tmp_path):
    input_path = unpack_lines(awkward_dir, "complaint_lines", tmp_path / "files")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = loading.load_complaints(
            spark, input_path, str(tmp_path / "table")
        ).collect()
    expected, _ = query(awkward_dir, loading_sql.QUOTED_COMPLAINT_RECORDS)
    assert_same_rows([row[2:] for row in actual], [row[2:] for row in expected])


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    plain_lines = [f"a{i}" for i in range(500)] + [""]
    gzip_lines = ["b0", "", "b2"]
    write_text(tmp_path / "a.txt", plain_lines)
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("\n".join(gzip_lines).encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = (
            read_numbered_lines(spark, str(tmp_path))
            .select("line_id", "line")
            .collect()
        )
    assert sorted(map(tuple, lines)) == list(enumerate(plain_lines + gzip_lines, 1))


def test_read_lines_opens_only_selected_files(spark, tmp_path):
    write_text(tmp_path / "new file.txt", ["wanted"])
    # Deliberately invalid gzip file: reading it would fail the job.
    (tmp_path / "old.txt.gz").write_bytes(b"not compressed")
    new_file = min(row.file_name for row in list_files(spark, str(tmp_path)).collect())
    assert [
        row.line for row in read_lines(spark, str(tmp_path), [new_file]).collect()
    ] == ["wanted"]


@pytest.mark.parametrize(
    ("line", "field"),
    [
        (trip_line(pickup=("N/A", 40.0)), "lon_start"),
        (trip_line().replace("03-01 08:00", "02-30 08:00"), "start_ts"),
    ],
)
def test_strict_mode_reports_malformed_field(spark, tmp_path, line, field):
    path = write_text(tmp_path / "trips.csv", [trip_line(), line])
    assert centroids.centroid_from_text(spark, path).collect()
    with pytest.raises(SparkRuntimeException, match=f"Unreadable {field}"):
        centroids.centroid_from_text(spark, path, strict=True).collect()
    with pytest.raises(SparkRuntimeException, match=f"Unreadable {field}"):
        loading.load_trips(spark, path, str(tmp_path / "table"), strict=True)


def test_strict_mode_validates_vendors_and_allows_empty_fields(spark, tmp_path):
    trips_path = write_text(
        tmp_path / "trips.csv", [trip_line("1", seconds=None), "2", ""]
    )
    empty_code = write_text(tmp_path / "empty.csv", ["1,"])
    bad_code = write_text(tmp_path / "bad.csv", ["1,V1"])
    assert (
        longest_trips.longest_from_text(
            spark, trips_path, empty_code, strict=True
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable vendor: 'V1'"):
        longest_trips.longest_from_text(
            spark, trips_path, bad_code, strict=True
        ).collect()


def test_stage_overwrites_only_previous_output_and_requires_replace(spark, tmp_path):
    output_path = str(tmp_path / "table")
    stage(spark.range(2), output_path)
    with pytest.raises(AnalysisException, match="already exists"):
        stage(spark.range(3), output_path)
    assert stage(spark.range(3), output_path, replace=True).count() == 3

    input_path = write_text(tmp_path / "inbox/trips.csv", [trip_line()])
    for invalid_target in (str(tmp_path), str(tmp_path / "inbox"), input_path):
        with pytest.raises(FileExistsError):
            stage(spark.range(3), invalid_target, replace=True)
    assert Path(input_path).exists()


def test_uncommitted_snapshot_is_ignored_and_can_be_overwritten(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2), 9)
    table.write(spark.range(5), 10)
    next(tmp_path.glob("table/version-10/*/_SUCCESS")).unlink()
    assert (table.read().count(), table.next_version()) == (2, 10)
    table.write(spark.range(3), 10)
    assert (table.read().count(), table.read_before(10).count()) == (3, 2)


def test_previous_snapshot_is_found_without_listing_versions(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(2), 41)
    monkeypatch.delattr("fareground.sources.snapshots.entry_names")
    assert table.read_before(42).count() == 2


def test_with_changes_upserts_whole_rows_by_key(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(
        create_local_df(
            spark, [(1, "old"), (2, "old"), (None, "old")], "key int, value string"
        ),
        0,
    )
    changes_df = create_local_df(
        spark, [(2, None), (None, "new"), (3, "new")], "key int, value string"
    )
    expected = [(1, "old"), (2, None), (None, "new"), (3, "new")]
    assert_same_rows(table.with_changes(changes_df, ["key"], 1).collect(), expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_repartitions_only_scans_with_few_partitions(spark):
    many_partitions_df = spark.range(0, 100, 1, 50)
    assert repartition_small_scan(many_partitions_df) is many_partitions_df
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
