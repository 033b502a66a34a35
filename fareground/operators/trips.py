"""Clean trips, compute trip metrics and join trips to vendors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    hour,
    isnotnull,
    lit,
    when,
)

from fareground.functions import ColumnOrName, clock, geo
from fareground.functions.numeric import all_of
from fareground.operators.aggregates import grouped_argmax, grouped_mean, value_at_first
from fareground.operators.skew import Skew, salted_join

PICKUP = ("lon_start", "lat_start")
DROPOFF = ("lon_end", "lat_end")
COORDINATES = (*PICKUP, *DROPOFF)

# Replaces a zero-second duration so that the computed speed is never infinite.
ZERO_DURATION_SENTINEL = 100_000

# Gives grid cells about a kilometre wide.
CELLS_PER_DEGREE = 100


def has_position(coordinates: Sequence[str] = COORDINATES) -> Column:
    """Return whether all ``coordinates`` are finite and non-zero. Ranges are not checked."""
    return all_of(map(geo.is_usable, coordinates))


def has_valid_coordinates() -> Column:
    """Return whether the pickup and drop-off coordinates are present and within range."""
    return (
        has_position()
        & geo.is_valid_coordinate(*PICKUP)
        & geo.is_valid_coordinate(*DROPOFF)
    )


def located(trips: DataFrame, coordinates: Sequence[str] = COORDINATES) -> DataFrame:
    """Filter to trips with recorded positions."""
    return trips.filter(has_position(coordinates))


def filter_with_position_and_start(trips: DataFrame) -> DataFrame:
    """Filter to trips with recorded positions and a non-null start time."""
    return located(trips).filter(col("start_ts").isNotNull())


def downcast_coordinates(trips: DataFrame) -> DataFrame:
    """Cast coordinates to 32-bit floats, which halves their size and is accurate to about a metre."""
    return trips.withColumns({name: col(name).cast("float") for name in COORDINATES})


def with_hour(trips: DataFrame) -> DataFrame:
    """Add ``hour_of_day``, the pickup hour from 0 to 23."""
    return trips.withColumn("hour_of_day", hour("start_ts"))


def with_date(trips: DataFrame) -> DataFrame:
    """Add ``trip_date``, the pickup date."""
    return trips.withColumn("trip_date", clock.calendar_date("start_ts"))


def with_distance(trips: DataFrame) -> DataFrame:
    """Add ``distance_km``, the haversine distance from pickup to drop-off, or null if either is missing."""
    return trips.withColumn(
        "distance_km", when(has_position(), geo.haversine(*COORDINATES))
    )


def _duration(zero_as: int | None = None) -> Column:
    seconds = clock.seconds_between("start_ts", "end_ts")
    return (
        seconds if zero_as is None else when(seconds == 0, zero_as).otherwise(seconds)
    )


def with_duration(trips: DataFrame, zero_as: int | None = None) -> DataFrame:
    """Add the signed ``duration_s``, optionally replacing 0 with ``zero_as``."""
    return trips.withColumn("duration_s", _duration(zero_as))


def with_pickup_cell(
    trips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Filter to trips with valid pickup coordinates and add the pickup grid cell as ``cell_x`` and ``cell_y``."""
    cell_x, cell_y = (
        geo.grid_cell(coordinate, cells_per_degree) for coordinate in PICKUP
    )
    return trips.filter(geo.is_valid_coordinate(*PICKUP)).withColumns(
        {"cell_x": cell_x, "cell_y": cell_y}
    )


def measured(trips: DataFrame, zero_as: int | None = None) -> DataFrame:
    """Filter to trips with recorded positions and add ``distance_km`` and ``duration_s``."""
    return with_duration(with_distance(located(trips)), zero_as)


def enriched(trips: DataFrame) -> DataFrame:
    """Add the pickup hour and its label, distance, and duration (raw and with the zero sentinel) to every trip."""
    trips_with_hour = with_hour(trips).withColumn(
        "hour_label", clock.hour_label("start_ts")
    )
    return with_duration(with_distance(trips_with_hour)).withColumn(
        "marked_duration_s", _duration(ZERO_DURATION_SENTINEL)
    )


def join_vendors(
    trips: DataFrame, vendors: DataFrame, skew: Skew | None = None
) -> DataFrame:
    """Inner join trips to vendors on ``id``, returning ``id``, ``vendor`` and the remaining trip columns.

    Duplicate ids fan out, so reports that only aggregate the result should use ``join_vendors_weighted``. Hot ids
    are salted across several tasks. If ``skew`` is omitted, they are detected by scanning both tables' ids.
    """
    joined = salted_join(
        trips, vendors, "id", skew or Skew.measure(trips, vendors, "id")
    )
    return joined.select("id", "vendor", *trips.drop("id").columns)


def join_vendors_weighted(
    trips: DataFrame,
    vendors: DataFrame,
    skew: Skew | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join like ``join_vendors``, but with each output row representing ``n_pairs`` identical rows.

    If any id is heavily duplicated in either table, vendor rows are pre-aggregated: an id with a million trips
    and a million vendor rows then yields a million rows per vendor instead of the full cross product. Otherwise
    the aggregation is skipped to avoid an unnecessary shuffle.

    With ``keep_unmatched``, trips without a vendor row are kept, with null ``vendor`` and ``n_pairs``.
    """
    skew = skew or Skew.measure(trips, vendors, "id")
    if skew.has_floods:
        weighted_vendors = vendors.groupBy("id", "vendor").agg(
            count("*").alias("n_pairs")
        )
    else:
        weighted_vendors = vendors.withColumn("n_pairs", lit(1).cast("long"))
    return salted_join(
        trips,
        weighted_vendors,
        "id",
        Skew(left=skew.left),
        "left" if keep_unmatched else "inner",
    )


def join_vendors_distinct(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return the distinct rows of ``join_vendors``.

    If any id is heavily duplicated, the inputs are deduplicated first to limit fan-out. Otherwise the output is
    deduplicated, since the join has already co-located identical rows.
    """
    skew = Skew.measure(trips, vendors, "id")
    if skew.has_floods:
        return join_vendors(trips.distinct(), vendors.distinct(), Skew(left=skew.left))
    return join_vendors(trips, vendors, skew).distinct()


def join_trip_metrics_with_vendors(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute trip metrics, then apply ``join_vendors_weighted``. This order leaves fewer columns to shuffle."""
    return join_vendors_weighted(
        measured(trips), vendors, Skew.measure(trips, vendors, "id")
    )


def pickup_centroids(
    trips: DataFrame, keys: Sequence[ColumnOrName], weight: str | None = None
) -> DataFrame:
    """Return ``n_trips`` and the mean pickup position (``avg_lat``, ``avg_lon``) for each group."""
    return grouped_mean(
        trips, keys, {"avg_lat": "lat_start", "avg_lon": "lon_start"}, weight
    )


def longest_per_vendor(
    vendor_trips: DataFrame, duration_mode: str = "longest"
) -> DataFrame:
    """Return ``max_distance_km`` and ``duration_s`` for each vendor.

    ``duration_mode`` selects the trip that supplies the duration: the ``longest`` by distance, with ties going
    to the longer duration, or the ``first`` by id.
    """
    if validate_duration_mode(duration_mode) == "first":
        first_duration = value_at_first("duration_s", order_by="id").alias("duration_s")
        return vendor_trips.groupBy("vendor").agg(
            F.max("distance_km").alias("max_distance_km"), first_duration
        )
    longest_trips = grouped_argmax(
        vendor_trips, ["vendor"], ["distance_km", "duration_s"]
    )
    return longest_trips.withColumnRenamed("distance_km", "max_distance_km")


def validate_duration_mode(duration_mode: str) -> str:
    """Return ``duration_mode`` if it is "longest" or "first"; otherwise raise ``ValueError``."""
    if duration_mode not in ("longest", "first"):
        raise ValueError(
            f"The duration is that of the 'longest' or the 'first' trip, not {duration_mode!r}"
        )
    return duration_mode


def longest_per_id(trips: DataFrame) -> DataFrame:
    """Return the longest trip for each non-null id, ranked by ``distance_km`` and then ``duration_s``."""
    return grouped_argmax(
        trips.filter(isnotnull("id")), ["id"], ["distance_km", "duration_s"]
    )


def join_longest_per_vendor(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Join trips that already have distance and duration to vendors, then apply ``longest_per_vendor``.

    Both sides are deduplicated before the join, so no id can be a hot key.
    """
    return longest_per_vendor(longest_per_id(trips).join(vendors.distinct(), "id"))


def longest_first_order() -> list[Column]:
    """Return sort expressions for descending distance, then descending duration, then ascending id."""
    return [desc("distance_km"), desc_nulls_last("duration_s"), asc("id")]
