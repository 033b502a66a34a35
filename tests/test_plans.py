"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    rand,
    spark_partition_id,
    when,
)

from fareground.operators import joins, percentiles
from fareground.operators import trips as ops
from fareground.operators.joins import with_join_hint
from fareground.operators.regions import with_min_neighbour
from fareground.operators.skew import Skew
from fareground.plans import (
    centroids,
    features,
    longest_trips,
    maintenance,
    matching,
    trip_steps,
    words,
)
from fareground.scratch import materialize
from tests.support import (
    executed_plan,
    scans_of,
    session_settings,
    trip,
    trip_line,
    write_tables,
    write_text,
)

# Make Spark shuffle thousands of rows the way it would shuffle billions.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def make_skewed_ids(spark, n_rows):
    """Return a DataFrame with 60 partitions in which a third of the rows share one hot id."""
    trip_id = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(0, n_rows, 1, 60).select(
        trip_id.alias("id"), rand(1).alias("cost")
    )


@pytest.mark.parametrize("keep_unmatched", [False, True])
@pytest.mark.parametrize(
    ("skew", "settings"),
    [(None, {}), (Skew(has_floods=True), AGGRESSIVE_SKEW_JOIN_CONF)],
    ids=["salted", "adaptive"],
)
def test_hot_key_on_both_sides_causes_no_join_fanout_or_partition_skew(
    spark, skew, settings, keep_unmatched
):
    trips_df = make_skewed_ids(spark, 90_000)
    vendors_df = make_skewed_ids(spark, 90_000).select("id", lit(1).alias("vendor"))
    with session_settings(spark, SMALL_CLUSTER_CONF | settings):
        pairs_df = ops.join_vendors_weighted(trips_df, vendors_df, skew, keep_unmatched)
        stats = (
            pairs_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("n_pairs"), F.sum("cost"))
            .collect()
        )
    assert sum(row[1] for row in stats) == 90_000
    assert sum(row[2] for row in stats) == 30_000**2 + 60_000
    assert max(row[1] for row in stats) < 5_000


@pytest.mark.parametrize(("end", "hub", "least"), [("low", -1, -1), ("high", 6_000, 0)])
def test_high_degree_node_edges_are_spread_across_partitions(spark, end, hub, least):
    edges_df = (
        spark.range(6_000)
        .select(greatest("id", lit(hub)), F.least("id", lit(hub)))
        .toDF("high", "low")
    )
    with session_settings(spark, SMALL_CLUSTER_CONF):
        stats = (
            with_min_neighbour(edges_df, end)
            .groupBy(spark_partition_id(), "least")
            .count()
            .collect()
        )
    assert {row.least for row in stats} == {least}
    assert (
        sum(row["count"] for row in stats) == 6_000
        and max(row["count"] for row in stats) < 600
    )


def test_hot_key_is_not_shuffled_when_frequent_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 100)
    df = make_skewed_ids(spark, 6_000).select("id")
    lookup_df = spark.createDataFrame(df.groupBy("id").count().toArrow())
    with session_settings(spark, SMALL_CLUSTER_CONF):
        stats = (
            joins.lookup_join(df, lookup_df, ["id"], "count")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(row["count"] for row in stats) == 6_000
        and max(row["count"] for row in stats) < 600
    )


def test_percentile_refinement_does_not_shuffle_group_rows(spark, monkeypatch):
    def materialize_spy(rows, name):
        plans.append(executed_plan(rows))
        return materialize(rows, name)

    plans = []
    df = spark.range(999).selectExpr("if(id < 0, id, null) AS key", "1 + id / 1e9 AS x")
    monkeypatch.setattr(percentiles, "materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        medians = percentiles.grouped_percentiles(
            df, ["key"], "x", {"median": 50}
        ).collect()
    assert medians == [(None, 999, 1 + 499 / 1e9)]
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]


def write_clustered_skew_tables(output_dir, n_hot, n_others):
    """Write trip and vendor tables in which the rows for one hot id are contiguous."""
    ids = ["hot"] * n_hot + [str(i) for i in range(n_others)]
    return write_tables(
        output_dir,
        trips=[trip(key) for key in ids],
        trip_vendors=[(key, 1) for key in ids],
    )


@pytest.mark.parametrize(
    "job",
    [
        trip_steps.all_vendor_pairs,
        trip_steps.vendor_pairs_by_broadcast,
        trip_steps.vendor_pairs_by_merge,
    ],
)
def test_join_output_for_clustered_hot_key_is_spread_across_partitions(
    spark, tmp_path, job
):
    pairs_df = job(spark, write_clustered_skew_tables(tmp_path, 3_000, 20_000))
    partition_sizes = [
        n_pairs
        for _, n_pairs in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3_000**2 + 20_000
        and max(partition_sizes) <= sum(partition_sizes) / 4
    )


@pytest.mark.parametrize(
    "job",
    [
        centroids.centroid_from_csv,
        centroids.centroid_via_parquet,
        longest_trips.longest_from_text,
        longest_trips.longest_from_csv,
        longest_trips.longest_via_parquet,
    ],
)
def test_each_input_file_is_scanned_once(spark, tmp_path, job):
    paths = write_text(tmp_path / "in/trips.csv", [trip_line("1")]), write_text(
        tmp_path / "in/vendors.csv", ["1,7"]
    )
    staging_args = [str(tmp_path / "stage")] if "parquet" in job.__name__ else []
    with scans_of(spark, tmp_path / "in") as scans:
        assert len(job(spark, *paths, *staging_args).collect()) == 1
    assert len(scans) == 2


def test_unused_fields_are_not_parsed(spark, sample_dir):
    plan = executed_plan(centroids.hourly_centroid_sql(spark, sample_dir))
    assert "start_ts" in plan and "end_ts" not in plan and "cost" not in plan


@pytest.mark.parametrize("strategy", ["auto", "merge"])
def test_staged_vendor_table_is_scanned_once(spark, tmp_path, strategy):
    paths = write_text(tmp_path / "trips.csv", [trip_line("1")]), write_text(
        tmp_path / "vendors.csv", ["1,7"]
    )
    with scans_of(spark, tmp_path / "stage/trip_vendors") as scans:
        matching.fetch_vendor_trips(
            spark, *paths, str(tmp_path / "stage"), strategy=strategy
        ).collect()
    assert len(scans) == 1


def test_join_jobs_override_default_join_strategy(spark, sample_dir):
    with session_settings(spark, SMALL_CLUSTER_CONF):
        assert "BroadcastHashJoin" in executed_plan(
            trip_steps.vendor_pairs_by_broadcast(spark, sample_dir)
        )
    plan = executed_plan(trip_steps.vendor_pairs_by_merge(spark, sample_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_trips_are_sorted_by_hour(spark, sample_dir):
    rows = trip_steps.trips_in_hour_order(spark, sample_dir).collect()
    sort_keys = [
        [(row[name] is None, row[name]) for name in ("hour_of_day", "start_ts", "id")]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_broadcast_hint_applies_only_within_row_limit(spark):
    left_df = spark.range(1000)
    right_df = spark.range(100)
    with session_settings(spark, SMALL_CLUSTER_CONF):
        assert "BroadcastHashJoin" in executed_plan(
            left_df.join(with_join_hint(right_df, "broadcast", 100), "id")
        )
    assert "Broadcast" not in executed_plan(
        left_df.join(with_join_hint(right_df, "broadcast", 99), "id")
    )


def test_unreplicated_join_does_not_broadcast(spark, sample_dir):
    assert "BroadcastHashJoin" in executed_plan(
        matching.limited_join(spark, sample_dir)
    )
    plan = executed_plan(matching.limited_join_unreplicated(spark, sample_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_filters_do_not_reparse_lines(spark, sample_dir):
    filters = re.findall(
        r"Filter .*", executed_plan(centroids.hourly_centroid(spark, sample_dir))
    )
    assert filters and not any(
        "split(" in condition or "RLIKE" in condition for condition in filters
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = executed_plan(centroids.weekday_hour_drift(spark, sample_dir))
    assert "Not(EqualTo(lon_start,0.0))" in plan
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]) == [
        "start_ts",
        *ops.COORDINATES,
    ]


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(longest_trips.fastest_trips(spark, sample_dir)),
    )
    assert "TakeOrderedAndProject" in executed_plan(
        words.top_k_vocabulary(spark, sample_dir)
    )


def test_tfidf_tokenizes_once_without_hash_partitioning_or_python_udfs(
    spark, sample_dir
):
    plan = executed_plan(features.tfidf_weights(spark, sample_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "hashpartitioning" not in plan and "Python" not in plan


@pytest.mark.parametrize("is_flooded", [False, True])
def test_bucketed_tables_join_without_shuffle(spark, sample_dir, tmp_path, is_flooded):
    data_dir = (
        write_clustered_skew_tables(tmp_path, 3_000, 6_000)
        if is_flooded
        else sample_dir
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(maintenance.bucketed_longest_trip(spark, data_dir))
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(id" not in plan


def test_date_filter_uses_partition_pruning(spark, awkward_dir, tmp_path):
    maintenance.write_date_partitions(
        trip_steps.stored_trips(spark, awkward_dir), str(tmp_path)
    )
    plan = executed_plan(
        maintenance.read_date_partitions(spark, str(tmp_path)).filter(
            "trip_date = '2015-03-08'"
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*2015-03-08", plan)
