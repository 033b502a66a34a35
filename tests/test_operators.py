"""Test the generic operators against brute-force references, using data with skewed keys, ties and nulls."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import avg, col, desc, greatest, lit, when

from fareground.frames import create_local_df
from fareground.operators.aggregates import deduplicate_within_batches, top_per_group
from fareground.operators.concurrency import peak_overlap
from fareground.operators.joins import lookup_join, with_join_hint
from fareground.operators.percentiles import grouped_percentiles
from fareground.operators.quoted_records import join_quoted_lines
from fareground.operators.running import with_exclusive_running_total
from fareground.operators.sampling import sample_by_key, with_split
from fareground.operators.skew import Skew, salted_join
from tests.support import as_lines, assert_same_rows

LINES_SCHEMA = "line_id bigint, file_name string, line string"


def test_running_totals_carry_across_block_boundaries(spark):
    rng = random.Random(1)
    boundaries = [
        boundary + offset
        for boundary in (0, 2**16, 2**40, -(2**40))
        for offset in (-1, 0, 1)
    ]
    positions = sorted(
        {
            -(2**63),
            2**63 - 1,
            *boundaries,
            *(rng.randrange(-(2**42), 2**42) for _ in range(200)),
        }
    )
    rows = [
        (rng.choice("aab"), position, rng.randrange(-5, 6)) for position in positions
    ]
    totals, expected = Counter(), []
    for group, position, value in rows:
        expected.append((group, position, value, totals[group]))
        totals[group] += value
    df = create_local_df(spark, rows, "file string, at bigint, n int").repartition(3)
    assert_same_rows(
        with_exclusive_running_total(df, "before", col("n"), "at", ["file"]).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.lognormvariate(0, 3) * rng.choice([-1, 1]),
        lambda rng: 1 + 10 ** -rng.uniform(3, 15),
        lambda rng: rng.choice([0.0, 5e-324, 1.0, math.nextafter(1.0, 2), 1e308]),
    ],
    ids=["wide", "crowded", "tied"],
)
def test_percentiles_are_exact(spark, draw):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), draw(rng), rng.choice([1, 1, 7]))
        for _ in range(2000)
    ]
    rows += [(3, 4.0, 1), (3, None, 1)]
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for group in (1, 2, 3, None):
        values = sorted(
            x for key, x, n in rows if key == group and x is not None for _ in range(n)
        )
        expected.append(
            (
                group,
                len(values),
                *(values[-(-len(values) * p // 100) - 1] for p in percents.values()),
            )
        )
    df = create_local_df(spark, rows, "key int, x double, n bigint")
    assert set(
        map(tuple, grouped_percentiles(df, ["key"], "x", percents, "n").collect())
    ) == set(expected)


def test_peak_overlap_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        start = datetime(2015, 3, 6) + timedelta(hours=3 * rng.randrange(40))
        rows.append(
            (
                rng.choice([1, 1, 2, None]),
                start,
                start + timedelta(hours=rng.choice([3, 6, 24, 90, 9000])),
            )
        )
    expected = []
    for group in (1, 2, None):
        intervals = [(start, end) for key, start, end in rows if key == group]
        concurrency = {
            ts: sum(start <= ts < end for start, end in intervals)
            for ts, _ in sorted(intervals)
        }
        expected.append(
            (
                group,
                len(intervals),
                max(concurrency.values()),
                max(concurrency, key=concurrency.get),
            )
        )
    df = create_local_df(spark, rows, "key int, a timestamp_ntz, b timestamp_ntz")
    assert_same_rows(peak_overlap(df, ["key"], "a", "b").collect(), expected)


def test_batch_deduplication_keeps_one_copy_per_partition(spark):
    duplicates_df = spark.range(0, 9000, 1, 3).select(
        when(col("id") % 2 == 0, "copy").alias("text")
    )
    assert Counter(deduplicate_within_batches(duplicates_df).collect()) == {
        ("copy",): 3,
        (None,): 3,
    }


def test_top_per_group_caps_weighted_rows_at_limit(spark):
    df = create_local_df(
        spark, [(1, 9, 2), (1, 8, 10**15), (1, 7, 1)], "key int, score int, n bigint"
    )
    top_df = top_per_group(df, ["key"], [desc("score")], 4, weight="n")
    assert [row.score for row in top_df.orderBy("place").collect()] == [9, 9, 8, 8]
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_per_group(df, ["key"], ["score"], 5000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = (
        [("a", 1)] * 20
        + [(key, n) for key in ("a", "c", None) for n in range(20)]
        + [("b", 1), ("e", 1)]
    )
    right = [
        ("a", 1),
        ("a", 1),
        ("a", None),
        ("b", 2),
        ("b", 3),
        ("d", 1),
        ("e", 1),
        (None, 1),
    ]
    left = create_local_df(spark, left, "k string, x int")
    right = create_local_df(spark, right, "k string, y int")
    skew = Skew(left={"a": 3, "c": 2, None: 4}, right={"a": 2, "b": 4})
    salted_df = salted_join(left.repartition(5), right.repartition(5), "k", skew, how)
    assert_same_rows(salted_df.collect(), left.join(right, "k", how).collect())


def test_skew_is_measured_per_side_and_includes_null_keys(spark):
    def make_df(*hot_keys):
        key = col("id").cast("string")
        for value, n_rows in hot_keys:
            key = when(col("id") < n_rows, lit(value)).otherwise(key)
        return spark.range(300_000).select(key.alias("key"))

    assert Skew.measure(make_df(), make_df(), "key") == Skew()
    assert Skew.measure(make_df(), make_df(("warm", 2_000)), "key") == Skew(
        has_floods=True
    )
    assert Skew.measure(
        make_df(("hot", 104_000)), make_df((None, 160_000)), "key"
    ) == Skew({"hot": 6}, {None: 9}, True)


def test_skew_detects_hot_key_by_join_fanout(spark):
    df = spark.range(300_000).select(greatest("id", lit(3_000)).alias("key"))
    skew = Skew.measure(df, df, "key")
    assert skew.multiplies and skew.left[3_000] * skew.right[3_000] >= 64
    assert Skew.from_json(skew.to_json()) == skew


def test_lookup_join_is_correct_above_broadcast_limit(spark):
    keys = [key for key in range(1, 40) for _ in range(200 // key**2 + 1)]
    df = create_local_df(spark, [(key,) for key in keys], "key int")
    lookup_df = create_local_df(spark, Counter(keys).items(), "key int, uses bigint")
    joined_df = lookup_join(df, lookup_df, ["key"], "uses", max_broadcast_rows=10)
    assert_same_rows(joined_df.collect(), [(key, keys.count(key)) for key in keys])


def test_invalid_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="strategy"):
        with_join_hint(spark.range(1), "nested")
    with pytest.raises(ValueError, match="share"):
        sample_by_key(spark.range(1), "id", 75)


def test_stratified_split_matches_fractions_regardless_of_partitioning(spark):
    label = when(col("id") < 4000, "rare").otherwise("common")
    examples_df = spark.range(12_000).select(
        col("id").alias("doc_id"), label.alias("label")
    )
    split_df = with_split(examples_df, share_by_label={"rare": 0.2})
    train_fractions = dict(
        split_df.groupBy("label").agg(avg(col("is_train").cast("int"))).collect()
    )
    assert train_fractions == pytest.approx({"rare": 0.2, "common": 0.75}, abs=0.02)
    assert split_df.exceptAll(
        with_split(examples_df.repartition(7), share_by_label={"rare": 0.2})
    ).isEmpty()


@pytest.mark.parametrize("max_record_bytes", [100, 10**6])
def test_malformed_quotes_do_not_merge_lines_or_affect_other_files(
    spark, caplog, max_record_bytes
):
    # Two files are deliberately malformed: one has quotes mid-field, the other an unterminated quote.
    stray_quote_lines = [
        "before",
        'a 5" disk',
        *(f"line {i}" for i in range(50)),
        'a 3" disk',
        '"x',
        'y"',
    ]
    malformed = as_lines(stray_quote_lines, "broken.csv") + as_lines(
        ['a,"open', "for good"], "unclosed.csv", 200
    )
    lines = malformed + as_lines(['"one', "", 'record"', "", "last"], "sound.csv", 100)
    df = join_quoted_lines(
        create_local_df(spark, lines, LINES_SCHEMA), max_record_bytes
    )
    assert_same_rows(
        df.collect(),
        malformed + [(100, "sound.csv", '"one\n\nrecord"'), (104, "sound.csv", "last")],
    )
    assert "broken in 2 file(s), for example from line 2 of broken.csv" in caplog.text


def test_oversized_valid_record_raises_instead_of_splitting(spark):
    lines_df = create_local_df(
        spark, as_lines(['a,"one', "long " * 30, 'record",b']), LINES_SCHEMA
    )
    with pytest.raises(
        ValueError, match="line 1 of delivery.csv has more than 100 bytes"
    ):
        join_quoted_lines(lines_df, max_record_bytes=100)
