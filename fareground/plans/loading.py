"""Ingestion of raw files into typed Parquet tables. Each load overwrites its previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from fareground.frames import cached, repartition_small_scan
from fareground.operators import trip_lines
from fareground.operators.quoted_records import join_quoted_lines
from fareground.scratch import new_scratch_path
from fareground.sources.delimited import parse_csv
from fareground.sources.lines import read_numbered_lines
from fareground.sources.schemas import COMPLAINT_FIELDS, TRIPS, VENDORS
from fareground.sources.tables import stage, table_path


def _load_csv(
    spark: SparkSession, path: str, schema: StructType, output: str, strict: bool
) -> DataFrame:
    lines = repartition_small_scan(read_numbered_lines(spark, path)).filter(
        col("line") != ""
    )
    return stage(
        parse_csv(lines, schema, keep=["line_id"], strict=strict), output, replace=True
    )


def load_trips(
    spark: SparkSession, trips_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load each non-empty line of the trip CSV files as a typed row with its ``line_id``.

    Malformed values become null, or fail the load if ``strict`` is set.
    """
    return _load_csv(spark, trips_path, TRIPS, output, strict)


def load_vendors(
    spark: SparkSession, vendors_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load each non-empty line of the vendor CSV files as a typed row with its ``line_id``.

    Malformed vendor codes become null, or fail the load if ``strict`` is set.
    """
    return _load_csv(spark, vendors_path, VENDORS, output, strict)


def load_complaints(
    spark: SparkSession, complaints_path: str, output: str
) -> DataFrame:
    """Load quoted, multi-line complaint CSV, preserving commas and line breaks within narratives."""
    records = join_quoted_lines(read_numbered_lines(spark, complaints_path))
    return stage(
        parse_csv(records, COMPLAINT_FIELDS, keep=["line_id", "file_name"]),
        output,
        replace=True,
    )


def validate_trips(
    spark: SparkSession, trips_path: str, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid trip lines as typed rows, and quarantine the rest as raw text with a rejection reason.

    Both output paths must be new. Returns the quarantine table, and raises if input and output row counts differ.
    """
    lines = read_numbered_lines(spark, trips_path)
    # Parse once for both outputs, keeping the raw text only for quarantined rows.
    validated = trip_lines.parse_and_validate(repartition_small_scan(lines)).withColumn(
        "line", when(isnotnull("reason"), col("line"))
    )
    with cached(validated):
        trips = stage(trip_lines.accepted(validated), accepted_path)
        quarantine = stage(trip_lines.get_rejected_lines(validated), quarantine_path)
    n_lines = lines.count()
    n_written = trips.select().union(quarantine.select()).count()
    if n_written != n_lines:
        raise RuntimeError(
            f"{n_lines} lines were delivered, but {n_written} were accepted or rejected"
        )
    return quarantine


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip files into a typed Parquet table."""
    return load_trips(
        spark, table_path(data_dir, "trip_lines"), new_scratch_path(spark, "trips")
    )


def load_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw vendor files into a typed Parquet table."""
    return load_vendors(
        spark, table_path(data_dir, "vendor_lines"), new_scratch_path(spark, "vendors")
    )


def load_quoted_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw complaint files into a Parquet table of complete records."""
    return load_complaints(
        spark,
        table_path(data_dir, "complaint_lines"),
        new_scratch_path(spark, "complaints"),
    )


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid raw trip lines, each with the first rejection reason that applies."""
    output = new_scratch_path(spark, "validated")
    return validate_trips(
        spark,
        table_path(data_dir, "trip_lines"),
        f"{output}/trips",
        f"{output}/quarantine",
    )
