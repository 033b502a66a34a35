"""Explicit schemas for all inputs. Input schemas are never inferred from the data."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Ids look numeric but are compared as untrimmed strings.
TRIPS = _struct(
    id=StringType(),
    start_ts=TimestampNTZType(),
    end_ts=TimestampNTZType(),
    lon_start=DoubleType(),
    lat_start=DoubleType(),
    lon_end=DoubleType(),
    lat_end=DoubleType(),
    cost=DoubleType(),
)

# One row per report of a trip's vendor. This is as large as the trips table, not a small lookup table.
VENDORS = _struct(id=StringType(), vendor=IntegerType())

COMPLAINT_FIELDS = _struct(
    date_received=StringType(), product=StringType(), narrative=StringType()
)
COMPLAINTS = StructType([StructField("doc_id", LongType()), *COMPLAINT_FIELDS])

# Raw text, one row per line. ``line_id`` is unique and increases within each file.
LINES = _struct(line_id=LongType(), file_name=StringType(), line=StringType())

STOP_WORDS = _struct(word=StringType())

TABLES = {
    "trips": TRIPS,
    "trip_vendors": VENDORS,
    "complaints": COMPLAINTS,
    "trip_lines": LINES,
    "vendor_lines": LINES,
    "complaint_lines": LINES,
    "stop_words": STOP_WORDS,
}
