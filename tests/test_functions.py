"""Example-based and property-based tests for column expressions."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, size
from pyspark.sql.types import DateType

from fareground.frames import create_local_df
from fareground.functions import clock, geo, parsing, text
from fareground.functions.numeric import deterministic_uniform
from tests.support import session_settings

HALF_CIRCUMFERENCE_KM = math.pi * 6371


def evaluate(spark, column, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in create_local_df(spark, rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_double,
            {" -73.5 ": -73.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01, "1e-999": 0.0},
            [
                "",
                " ",
                "NaN",
                "Infinity",
                "1e999",
                "-1e999",
                "1d",
                "1f",
                "0x1p3",
                "\t1",
                "1\n",
                ".",
                "1 2",
                None,
            ],
        ),
        (
            parsing.parse_int,
            {" 7 ": 7, "+0007": 7, "-2147483648": -(2**31)},
            ["", "2147483648", "1.0", "1e1", "V1", "\t1", "٣", "-", None],
        ),
        (
            parsing.parse_timestamp,
            {
                "2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30),
                "2016-02-29 00:00:00": datetime(2016, 2, 29),
            },
            [
                "2015-02-29 00:00:00",
                "2015-03-01",
                "2015-03-01T10:00:00",
                "2015-03-01 24:00:00",
                "now",
                None,
            ],
        ),
    ],
)
def test_parsers_accept_only_the_expected_format(
    spark, ansi, parser, readable, unreadable
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parser("x"), readable) == list(readable.values())
        assert evaluate(spark, parser("x"), unreadable) == [None] * len(unreadable)


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="date"):
        parsing.parse_as("x", DateType())


def test_split_csv_ignores_quoted_commas(spark):
    field_counts = {
        "": 1,
        "a,b,": 3,
        '"a,b",c': 2,
        '"a"",b",c': 2,
        'a"b,c"d': 2,
        '"' + "x," * 50_000 + '"': 1,
    }
    assert evaluate(spark, size(parsing.split_csv("x")), field_counts) == list(
        field_counts.values()
    )


def test_durations_ignore_daylight_saving(spark):
    before_gap, in_gap, after_gap = (
        datetime(2015, 3, 8, hour, 30) for hour in (1, 2, 3)
    )
    intervals = [
        (before_gap, after_gap),
        (in_gap, after_gap),
        (after_gap, before_gap),
        (None, after_gap),
    ]
    seconds = evaluate(
        spark,
        clock.seconds_between("a", "b"),
        intervals,
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert seconds == [7200, 3600, -7200, None]


def distances(spark, routes):
    return evaluate(
        spark, geo.haversine(*"abcd"), routes, "a double, b double, c double, d double"
    )


def test_haversine_on_known_routes(spark):
    one_degree, antipodal, over_the_pole = distances(
        spark,
        [
            (-74.0, 40.0, -74.0, 41.0),
            (-73.98, 40.75, 106.02, -40.75),
            (0.0, 100.0, 180.0, 80.0),
        ],
    )
    assert one_degree == pytest.approx(111.194927)
    assert antipodal == pytest.approx(HALF_CIRCUMFERENCE_KM)
    assert over_the_pole == pytest.approx(0, abs=1e-3)
    assert (
        distances(
            spark, [(invalid, 1.0, 2.0, 3.0) for invalid in (None, math.nan, math.inf)]
        )
        == [None] * 3
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.floats(allow_nan=False, allow_infinity=False)] * 4),
        min_size=20,
        max_size=50,
    )
)
def test_haversine_is_symmetric_and_bounded(spark, routes):
    forward_distances = distances(spark, routes)
    assert forward_distances == distances(
        spark, [(*route[2:], *route[:2]) for route in routes]
    )
    assert all(0 <= km <= HALF_CIRCUMFERENCE_KM for km in forward_distances)


def test_grid_cell_rounds_down(spark):
    assert evaluate(
        spark, geo.grid_cell("x", 100), [-73.981, 40.759, -0.001, 1e300], "x double"
    ) == [
        -7399,
        4075,
        -1,
        None,
    ]


def test_tokenizes_on_runs_of_ascii_letters(spark):
    sentence = ["The BANK didn't\trefund $40, the naïve bank"]
    assert evaluate(spark, text.normalize_letters("x"), sentence) == [
        "the bank didn t refund   the na ve bank"
    ]
    words = evaluate(spark, text.words("x"), sentence)
    tokens = evaluate(
        spark,
        text.remove_words("x", {"the", "t", "didn't", "BANK"}),
        words,
        "x array<string>",
    )
    assert tokens == [["bank", "didn", "refund", "na", "ve", "bank"]]
    assert evaluate(spark, text.keep_words("x", []), words, "x array<string>") == [[]]


def test_deterministic_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        deterministic_uniform("id", 1).alias("a"),
        deterministic_uniform("id", 2).alias("b"),
    )
    mean, min_value, max_value, correlation = samples_df.agg(
        avg("a"), F.min("a"), F.max("a"), corr("a", "b")
    ).first()
    assert 0 <= min_value < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
