"""Tests on small, synthetic trip and complaint datasets whose results can be checked by hand."""

import math

import pytest

from fareground.operators.vocabulary import Vocabulary, explode_vectors
from fareground.plans import (
    centroids,
    classification,
    longest_trips,
    matching,
    views,
    words,
)
from fareground.plans.corpus import delivered_documents
from tests.support import assert_same_rows, trip, trip_line, write_tables, write_text

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def deliveries(tmp_path):
    """Write trip and vendor CSV files and return their paths. All valid trips run along a meridian."""
    trips = [
        trip_line("1", "2015-03-01 08:00:00", 600, (-74.0, 40.0), (-74.0, 40.08)),
        trip_line("2", "2015-03-01 08:30:00", 5400, (-73.0, 41.0), (-73.0, 42.0)),
        trip_line("3", "2015-03-01 09:00:00", 0, (-74.0, 40.0), (-74.0, 40.5)),
        trip_line("4", "2015-03-01 09:15:00", 300, (0, 0), (-74.0, 40.5)),
        trip_line("5", "2015-03-01 10:00:00", 300, (-74.0, 40.0), (-74.0, 0)),
        trip_line("6", "2015-03-01 23:50:00", 1200, (-74.0, 40.0), (-74.0, 40.25)),
        trip_line("7", "2015-03-01 23:00:00", 1800, (-74.0, 40.0), (-74.0, 40.25)),
        trip_line("8", "2015-03-01 11:00:00", 600, (-72.0, 42.0), (-72.0, 42.1)),
        trip_line("9", "2015-03-01 12:00:00", -60, (-0.5, 51.5), (-0.5, 51.6)),
    ]
    vendors = ["1,1", "2,1", "3,2", "4,2", "5,3", "6,4", "7,4", "7,4", "9,5", "99,1"]
    return write_text(tmp_path / "trips.csv", trips), write_text(
        tmp_path / "vendors.csv", vendors
    )


def test_hourly_centroid_from_text_csv_and_parquet(spark, deliveries, tmp_path):
    expected = [
        (8, 40.5, -73.5),
        (9, 40.0, -74.0),
        (11, 42.0, -72.0),
        (12, 51.5, -0.5),
        (23, 40.0, -74.0),
    ]
    expected_joined = [row for row in expected if row[0] != 11]
    assert centroids.centroid_from_text(spark, deliveries[0]).collect() == expected
    assert centroids.centroid_from_csv(spark, *deliveries).collect() == expected_joined
    assert (
        centroids.centroid_via_parquet(
            spark, *deliveries, str(tmp_path / "stage")
        ).collect()
        == expected_joined
    )


def expected_longest_trip_rows(zero_duration_value):
    rows = [
        (1, 1.0, 5400),
        (2, 0.5, zero_duration_value),
        (4, 0.25, 1800),
        (5, 0.1, -60),
    ]
    return [
        (vendor, degrees * KM_PER_DEGREE, seconds) for vendor, degrees, seconds in rows
    ]


def test_longest_trip_from_text_csv_and_parquet(spark, deliveries, tmp_path):
    assert_same_rows(
        longest_trips.longest_from_text(spark, *deliveries).collect(),
        expected_longest_trip_rows(100_000),
    )
    assert_same_rows(
        longest_trips.longest_from_csv(spark, *deliveries).collect(),
        expected_longest_trip_rows(0),
    )
    parquet_df = longest_trips.longest_via_parquet(
        spark, *deliveries, str(tmp_path / "stage")
    )
    assert_same_rows(parquet_df.collect(), expected_longest_trip_rows(0))


def test_duration_option_selects_first_trip_duration(spark, deliveries, tmp_path):
    first_durations = {1: 600, 2: 0, 4: 1200, 5: -60}
    expected = [
        (vendor, km, first_durations[vendor])
        for vendor, km, _ in expected_longest_trip_rows(0)
    ]
    assert_same_rows(
        longest_trips.longest_from_csv(spark, *deliveries, duration="first").collect(),
        expected,
    )
    parquet_df = longest_trips.longest_via_parquet(
        spark, *deliveries, str(tmp_path / "stage"), duration="first"
    )
    assert_same_rows(parquet_df.collect(), expected)
    with pytest.raises(ValueError, match="'last'"):
        longest_trips.longest_from_csv(spark, *deliveries, duration="last")


def test_rerun_overwrites_stale_and_partial_staging_files(spark, deliveries, tmp_path):
    staging_dir = tmp_path / "stage"
    longest_trips.longest_via_parquet(spark, *deliveries, str(staging_dir))
    write_text(staging_dir / "part-left-over.parquet", ["a made-up torn file"])
    assert_same_rows(
        longest_trips.longest_via_parquet(
            spark, *deliveries, str(staging_dir)
        ).collect(),
        expected_longest_trip_rows(0),
    )
    assert spark.read.parquet(str(staging_dir)).count() == 7


def test_downcast_coordinates_are_stored_as_float32(spark, deliveries, tmp_path):
    staging_dir = str(tmp_path / "stage")
    rows = sorted(
        longest_trips.longest_via_parquet(
            spark, *deliveries, staging_dir, narrow_coordinates=True
        ).collect()
    )
    assert dict(spark.read.parquet(staging_dir).dtypes)["lat_end"] == "float"
    assert [row[1] for row in rows] == pytest.approx(
        [row[1] for row in expected_longest_trip_rows(0)], abs=1e-3
    )


def test_joined_trips_are_registered_as_sql_views(spark, deliveries):
    longest_trips.longest_from_csv(spark, *deliveries, view="rides")
    assert spark.sql("SELECT count(*), max(duration_s) FROM rides").first() == (7, 5400)
    group_cols = "id, vendor, distance_km, duration_s"
    weighted_rows = spark.sql(
        f"SELECT {group_cols}, sum(n_pairs) FROM rides_weighted GROUP BY ALL"
    ).collect()
    assert len(weighted_rows) == 6
    assert_same_rows(
        weighted_rows,
        spark.sql(f"SELECT {group_cols}, count(*) FROM rides GROUP BY ALL").collect(),
    )


def test_sql_over_view_runs_custom_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[trip("1"), trip("2", seconds=0)], trip_vendors=[("2", 5)]
    )
    custom_sql = "SELECT vendor, marked_duration_s FROM enriched_trips JOIN trip_vendors USING (id)"
    assert views.sql_over_view(spark, data_dir, custom_sql).collect() == [(5, 100_000)]


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "merge"])
def test_limited_join_uses_first_vendor_rows(spark, deliveries, tmp_path, strategy):
    joined_df = matching.fetch_vendor_trips(
        spark, *deliveries, str(tmp_path / "stage"), 4, strategy
    )
    assert sorted(row[:2] for row in joined_df.collect()) == [
        ("1", 1),
        ("2", 1),
        ("3", 2),
        ("4", 2),
    ]


def test_tfidf_computes_each_statistic_over_correct_row_subset(spark, tmp_path):
    lines = [
        "2019-01-05,Mortgage,The LOAN loan loan and the bank fee!",
        "2018-07-01,Debt collection,Bank fee 42 zebra",
        "2017-03-09,Mortgage,loan fee, bank bank",
        "2016-02-02,Credit card,the and of",
        "2015-05-05,,bank",
        "2020-01-01,Mortgage,loan",
        "2019-09-09,Mortgage,",
        "continuation of a wrapped narrative",
    ]
    documents = delivered_documents(
        spark, write_text(tmp_path / "complaints.csv", lines), ["the", "and", "of"]
    )
    vocabulary = Vocabulary.fit(documents, size=3)
    loan_idf = math.log(5 / 2)
    bank_idf = math.log(5 / 2)
    fee_idf = math.log(5 / 3)
    assert vocabulary.terms == ("loan", "bank", "fee")
    assert vocabulary.idf == pytest.approx((loan_idf, bank_idf, fee_idf))

    entries_df = explode_vectors(
        vocabulary.examples(documents), "line_id", tfidf="features"
    ).drop("entry_no")
    first_doc_entries = [
        (1, 0, 0.6 * loan_idf),
        (1, 1, 0.2 * bank_idf),
        (1, 2, 0.2 * fee_idf),
    ]
    other_doc_entries = [
        (2, 1, 0.5 * bank_idf),
        (2, 2, 0.5 * fee_idf),
        (3, 0, 0.5 * loan_idf),
        (3, 2, 0.5 * fee_idf),
    ]
    assert_same_rows(entries_df.collect(), first_doc_entries + other_doc_entries)

    vocabulary.save(spark, str(tmp_path / "vocabulary"))
    assert Vocabulary.load(spark, str(tmp_path / "vocabulary")) == vocabulary


def test_term_in_every_document_keeps_explicit_zero_tfidf(spark, tmp_path):
    documents = delivered_documents(
        spark,
        write_text(tmp_path / "complaints.csv", ["2015,a,fee", "2015,b,fee loan"]),
    )
    entries_df = explode_vectors(
        Vocabulary.fit(documents).examples(documents), "line_id", tfidf="features"
    )
    assert_same_rows(
        entries_df.drop("entry_no").collect(),
        [(1, 0, 0.0), (2, 0, 0.0), (2, 1, math.log(2) / 2)],
    )


def test_english_stop_words_are_removed_by_default(spark, tmp_path):
    lines = [
        "2015,loan,I was told that the escrow",
        "2015,card,they have my rewards",
        "2015,card,it is what it is",
    ]
    path = write_text(tmp_path / "complaints.csv", lines * 20)
    default, unfiltered = (
        classification.classify_text(spark, path, *args).first() for args in ([], [()])
    )
    assert (default.n_documents, default.n_terms, default.n_vectors) == (60, 3, 40)
    assert (unfiltered.n_terms, unfiltered.n_vectors) == (
        13,
        60,
    ) and 35 < unfiltered.n_train < 55


def test_audit_ranks_words_under_both_stop_word_lists(spark, tmp_path):
    complaints = [
        (1, "2015", None, "The the the bank bank should fee zebra"),
        (2, "2020", None, "late"),
    ]
    data_dir = write_tables(
        tmp_path, complaints=complaints, stop_words=[("the",), ("bank",)]
    )
    assert sorted(
        words.stop_list_audit(spark, data_dir, vocabulary_size=2).collect()
    ) == [
        ("bank", 2, True, False, None, 0),
        ("fee", 1, False, False, 0, 1),
        ("should", 1, False, True, 1, None),
        ("the", 3, True, True, None, None),
        ("zebra", 1, False, False, None, None),
    ]


def test_chi_square_is_zero_for_single_label(spark, tmp_path):
    complaints = [(i, "2015", "loan", "fee" if i < 7 else "123") for i in range(49)]
    scores_df = words.term_label_chi_square(
        spark, write_tables(tmp_path, complaints=complaints)
    )
    assert scores_df.collect() == [("fee", 7, 0.0)]
