"""Every job whose result is stated in SQL gives the same columns, types and rows as DuckDB."""

import pytest

from fareground.frames import run_concurrently
from fareground.operators.skew import Skew
from fareground.plans import (
    centroids,
    longest_trips,
    maintenance,
    matching,
    vendor_reports,
)
from fareground.streaming import trips
from tests.stated_jobs import JOBS_WITH_REFERENCE_SQL
from tests.support import assert_matches_sql

JOBS_WITH_JOINS = [
    centroids.hourly_centroid_sql,
    centroids.centroid_variants,
    centroids.vendor_hourly_centroid,
    longest_trips.longest_trip,
    longest_trips.longest_trip_parquet,
    longest_trips.top_trips_per_vendor,
    longest_trips.fastest_trips,
    maintenance.upsert_trip_deliveries,
    matching.limited_join_unreplicated,
    vendor_reports.vendor_data_quality,
    vendor_reports.vendor_day_totals,
    vendor_reports.peak_concurrent_trips,
    trips.stream_trip_vendor_match,
]


@pytest.mark.parametrize(
    ("job", "statement"),
    JOBS_WITH_REFERENCE_SQL,
    ids=[job.__name__ for job, _ in JOBS_WITH_REFERENCE_SQL],
)
def test_job_matches_its_statement(
    spark, sample_dir, awkward_dir, empty_dir, job, statement
):
    def compare(data_dir):
        # A session each, so that the jobs' named views do not meet.
        assert_matches_sql(job(spark.newSession(), data_dir), data_dir, statement)

    run_concurrently(spark, compare, [sample_dir, awkward_dir, empty_dir])


def test_the_comparisons_run_in_a_zone_with_daylight_saving(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/New_York"
    )


@pytest.mark.parametrize("job", JOBS_WITH_JOINS)
def test_the_route_for_hot_ids_gives_the_same_result(
    spark, awkward_dir, monkeypatch, job
):
    skew = Skew(
        left={"hot": 3, "7": 2, None: 2},
        right={"hot": 2, "": 2},
        has_floods=True,
        multiplies=True,
    )
    monkeypatch.setattr(Skew, "of_samples", lambda *samples: skew)
    assert_matches_sql(
        job(spark, awkward_dir), awkward_dir, dict(JOBS_WITH_REFERENCE_SQL)[job]
    )
