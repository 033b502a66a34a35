"""Test the CLI in-process, using the shared Spark session."""

import pytest

from fareground import cli
from tests.stated_jobs import JOBS_WITH_REFERENCE_SQL
from tests.support import trip_line, write_text


def test_every_job_is_registered_as_a_command():
    assert {job for job, _ in JOBS_WITH_REFERENCE_SQL} <= set(
        cli.discover_jobs().values()
    )
    assert {
        "classify_text",
        "fetch_vendor_trips",
        "merge_deliveries",
        "load_complaints",
    } <= set(cli.discover_jobs())


def test_option_types_and_defaults_match_job_signature():
    argv = [
        "classify_text",
        "--complaints-path",
        "in",
        "--stop-words",
        "a",
        "the",
        "--train-share",
        "0.5",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.stop_words, options.train_share, options.vocabulary_size) == (
        ["a", "the"],
        0.5,
        128,
    )


def test_reports_missing_input_path(capsys):
    with pytest.raises(SystemExit):
        cli.main(["centroid_from_text"])
    assert "--trips-path" in capsys.readouterr().err


def test_prints_or_saves_result(spark, tmp_path, capsys):
    argv = [
        "centroid_from_text",
        "--trips-path",
        write_text(tmp_path / "trips.csv", [trip_line()]),
        "--strict",
    ]
    cli.main(argv)
    assert "-74.0" in capsys.readouterr().out
    cli.main([*argv, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(8, 40.0, -74.0)]
