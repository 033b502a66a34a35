"""Test that approximate aggregations stay within their documented error bounds."""

import bisect
import itertools
import string

import pytest

from fareground.plans import common_sql, longest_trips, maintenance, words, words_sql
from tests.support import query, trip, write_tables

ALL_TABLES = ["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with more distinct words and IDs than a sketch holds, and distances too close for one histogram."""
    rare_words = [
        "".join(letters)
        for letters in itertools.product(string.ascii_lowercase[:16], repeat=4)
    ]
    borderline_words = [
        f"z{letter}"
        for rank, letter in enumerate(string.ascii_lowercase)
        for _ in range(20 + 3 * rank)
    ]
    texts = [
        " ".join((rare_words + borderline_words)[start::50]) for start in range(50)
    ]
    trips = [
        trip(
            str(n // 2), f"2015-03-0{1 + n % 2} 08:00:00", pickup=(-74.0, 40 + n * 1e-9)
        )
        for n in range(40_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        complaints=[
            (complaint_id, "2015", "loan", text)
            for complaint_id, text in enumerate(texts)
        ],
        trips=trips,
        trip_vendors=[(str(trip_id), 1) for trip_id in range(20_000)],
    )


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_distance_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT vendor, list(distance_km ORDER BY distance_km) FROM {common_sql.TRIP_METRICS_WITH_VENDOR} GROUP BY 1"
    distances = dict(query(data_dir, sql)[0])
    estimates = longest_trips.approx_distance_quantiles(spark, data_dir).collect()
    assert {row.vendor: row.n_trips for row in estimates} == {
        key: len(km) for key, km in distances.items()
    }
    for vendor, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, km in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(distances[vendor], km * (1 - 1e-10)) + 1
            max_rank = bisect.bisect_right(distances[vendor], km * (1 + 1e-10))
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1)
                <= probability * n
                <= max_rank + (0.002 * n + 1)
            )


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT kind, CAST(date_trunc(kind, start_ts) AS DATE), count(*), count(DISTINCT id),
               count(DISTINCT (lon_start, lat_start))
        FROM (SELECT *, unnest(['day', 'month']) AS kind FROM {common_sql.TRIP_METRICS} WHERE start_ts IS NOT NULL)
        GROUP BY 1, 2 ORDER BY 1, 2"""
    exact_counts, _ = query(data_dir, sql)
    estimates = sorted(maintenance.approx_distinct_trips(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for estimate, expected in zip(estimates, exact_counts):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_frequent_words_include_all_heavy_hitters_and_no_rare_words(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    counts = {
        term: count for term, count, _ in query(data_dir, words_sql.WORD_COUNT)[0]
    }
    total = sum(counts.values())
    estimates = words.approx_frequent_words(spark, data_dir).collect()
    assert {row.term for row in estimates} >= {
        term for term, count in counts.items() if count >= total / 1000
    }
    for term, approx_count, n_tokens in estimates:
        assert n_tokens == total
        assert counts[term] >= total / 2000
        assert abs(approx_count - counts[term]) <= total / 4000
