"""Shared helpers for jobs that join raw trip and vendor files. Each input is read once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fareground.frames import run_concurrently
from fareground.operators.skew import Skew
from fareground.operators.trips import join_vendors, join_vendors_weighted
from fareground.scratch import materialize
from fareground.sources.delimited import cast_fields, read_csv, read_csv_fields
from fareground.sources.schemas import TRIPS, VENDORS
from fareground.sources.tables import stage


def register_pair_views(
    spark: SparkSession,
    trips_path: str,
    vendors_path: str,
    view: str,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> dict[str, DataFrame]:
    """Register temp views of the transformed trips joined to vendors, and return ``trips`` and ``vendors`` to query.

    ``view`` has one row per pair; in ``view`` + ``_weighted``, each row represents ``n_pairs`` identical pairs.
    Both are lazy and rely on adaptive query execution for skewed ids. The returned trips parse only ``columns``.
    """
    fields = read_csv_fields(spark, trips_path, TRIPS.names)
    vendors = read_csv(spark, vendors_path, VENDORS)
    full_trips, projected_trips = (
        transform(cast_fields(fields.select(*names), TRIPS))
        for names in (TRIPS.names, columns)
    )
    assumed_skew = Skew(has_floods=True)
    join_vendors(full_trips, vendors, assumed_skew).createOrReplaceTempView(view)
    join_vendors_weighted(full_trips, vendors, assumed_skew).createOrReplaceTempView(
        f"{view}_weighted"
    )
    return {"trips": projected_trips, "vendors": vendors}


def stage_pairs(trips: DataFrame, vendors: DataFrame, path: str) -> DataFrame:
    """Join parsed trips and vendors, overwrite ``path`` with the result, and return the staged table.

    Both sides are first materialized as typed scratch tables, so skew detection scans one column, not raw text.
    """
    materialized = run_concurrently(
        trips.sparkSession, lambda df: materialize(df, "parsed"), [trips, vendors]
    )
    return stage(join_vendors(*materialized), path, replace=True)
