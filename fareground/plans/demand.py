"""Taxi demand analysis: wait times until the next pickup, ride-sharing candidates, and pickup forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from fareground.functions import clock, geo
from fareground.operators import trips as ops
from fareground.operators.ride_sharing import find_nearest_partners
from fareground.plans.reporting import publish_report
from fareground.scratch import materialize, new_scratch_path
from fareground.sources.tables import read_table, stage

_CELL_COLUMNS = ("cell_x", "cell_y")
_HOURS_PER_WEEK = 168
# Smoothing prior: at this many expected pickups in an hour, the cell's and the city's daily profiles have equal weight.
_PRIOR_PICKUPS = 30


def _to_grid_cell(point: Sequence[str]) -> list[Column]:
    return [
        geo.grid_cell(coordinate, ops.CELLS_PER_DEGREE).alias(name)
        for name, coordinate in zip(_CELL_COLUMNS, point)
    ]


def next_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wait from each drop-off to the next pickup in the same grid cell, by cell and hour of day.

    Events are aggregated per second and windowed by cell and day, falling back to the first pickup on a later
    day. This limits each window partition to one row per second of a day, regardless of skew across cells.
    """
    trips = read_table(spark, data_dir, "trips").filter(
        ops.has_valid_coordinates() & (col("end_ts") > col("start_ts"))
    )
    endpoints = [
        struct(
            *_to_grid_cell(point),
            col(time_col).alias("time"),
            lit(point is ops.PICKUP).alias("is_pickup"),
        )
        for point, time_col in ((ops.PICKUP, "start_ts"), (ops.DROPOFF, "end_ts"))
    ]
    events = trips.select(inline(array(*endpoints))).withColumn(
        "day", clock.calendar_date("time")
    )
    first_pickup = F.min(when(col("is_pickup"), col("time"))).alias("pickup")
    cell_day_keys = [*_CELL_COLUMNS, "day"]
    per_second = events.groupBy(*cell_day_keys, "time").agg(
        first_pickup, count_if(~col("is_pickup")).alias("n")
    )
    later_days_window = (
        Window.partitionBy(*_CELL_COLUMNS)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_day = (
        events.groupBy(*cell_day_keys)
        .agg(first_pickup)
        .select(*cell_day_keys, F.min("pickup").over(later_days_window).alias("later"))
    )

    same_day_pickup = F.min("pickup").over(
        Window.partitionBy(*cell_day_keys).orderBy(desc("time"))
    )
    wait_s = clock.seconds_between("time", coalesce(same_day_pickup, "later"))
    waits = per_second.join(per_day, cell_day_keys).withColumn("wait_s", wait_s)
    n_followed = F.sum(when(isnotnull("wait_s"), col("n")).otherwise(0))
    by_cell_hour = waits.filter(col("n") > 0).groupBy(
        *_CELL_COLUMNS, F.hour("time").alias("hour_of_day")
    )
    return by_cell_hour.agg(
        F.sum("n").alias("n_dropoffs"),
        n_followed.alias("n_followed"),
        F.sum(when(col("wait_s") <= 600, col("n")).otherwise(0)).alias(
            "n_within_10min"
        ),
        try_divide(F.sum(col("wait_s").cast("double") * col("n")), n_followed).alias(
            "mean_wait_s"
        ),
    )


def shareable_trips(
    spark: SparkSession, data_dir: str, max_km: float = 0.5, max_gap_s: int = 600
) -> DataFrame:
    """Find each trip's ride-sharing candidate: the trip closest in time with a nearby pickup and drop-off."""
    trips = (
        read_table(spark, data_dir, "trips")
        .filter(ops.has_valid_coordinates())
        .dropna(subset=["id", "start_ts"])
    )
    return find_nearest_partners(trips, max_km, max_gap_s)


def _compute_weekly_seasonality(history: DataFrame) -> tuple[list[float], list[float]]:
    """Return the share of historical pickups for each hour of the week, per occurrence of that hour and in total.

    The history is assumed to start at the 0.1th percentile of pickups, so outlier dates do not dilute the rates.
    """
    hourly_counts = history.groupBy("hour").agg(F.sum("n_pickups").alias("n"))
    # These unpartitioned windows process only one row per calendar hour.
    is_past_cutoff = 1000 * F.sum("n").over(Window.orderBy("hour")) > F.sum("n").over(
        Window.partitionBy()
    )
    flagged = hourly_counts.withColumn("begun", when(is_past_cutoff, col("hour")))
    slots = (
        flagged.groupBy(pmod("hour", lit(_HOURS_PER_WEEK)))
        .agg(F.sum("n"), F.min("begun"))
        .collect()
    )
    first_hour = min(
        [start_hour for _, _, start_hour in slots if start_hour is not None], default=0
    )
    counts = {slot: n for slot, n, _ in slots}
    total = sum(n for _, n, _ in slots) or 1
    shares = [counts.get(slot, 0) / total for slot in range(_HOURS_PER_WEEK)]
    return [
        share / max(1, (slot - first_hour) // _HOURS_PER_WEEK)
        for slot, share in enumerate(shares)
    ], shares


def pickup_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str = "2015-03-01",
    n_days: int = 31,
    min_pickups: int = 50,
) -> DataFrame:
    """Forecast hourly pickups per busy cell from trips before ``first_day``, and return them with the actuals.

    The forecast is the cell's historical pickup count times the citywide weekly seasonality, adjusted by a
    smoothed hour-of-day factor for the cell. Writes ``forecast`` and ``errors`` under ``output``; ``errors`` holds
    the MSE of the model and of a baseline that predicts each cell's average over the previous two months.
    """
    output = output or new_scratch_path(spark, "demand")
    origin = lit(first_day).cast("timestamp_ntz")
    trips = read_table(spark, data_dir, "trips").filter(
        ops.has_valid_coordinates() & isnotnull("start_ts")
    )
    hour_offset = floor(clock.seconds_between(origin, "start_ts") / 3600).alias("hour")
    counts = materialize(
        trips.groupBy(*_to_grid_cell(ops.PICKUP), hour_offset).agg(
            count("*").alias("n_pickups")
        ),
        "cell-hours",
    )
    history = counts.filter(col("hour") < 0)
    hour_of_day = pmod("hour", lit(24)).cast("int")
    rates, shares = _compute_weekly_seasonality(history)

    by_hour = array(
        *[
            F.sum(when(hour_of_day == hour, col("n_pickups")).otherwise(0))
            for hour in range(24)
        ]
    )
    cells = history.groupBy(*_CELL_COLUMNS).agg(
        F.sum("n_pickups").alias("n_past"), by_hour.alias("by_hour")
    )
    forecast_hours = explode(sequence(lit(0), lit(24 * n_days - 1)))
    cell_hours = cells.filter(col("n_past") >= min_pickups).withColumn(
        "hour", forecast_hours
    )
    expected = (
        col("n_past") * lit([sum(shares[hour::24]) for hour in range(24)])[hour_of_day]
    )
    cell_hour_factor = (col("by_hour")[hour_of_day] + _PRIOR_PICKUPS) / (
        expected + _PRIOR_PICKUPS
    )
    predicted = (
        col("n_past") * lit(rates)[col("hour") % _HOURS_PER_WEEK] * cell_hour_factor
    )
    cell_hours = cell_hours.select(
        *_CELL_COLUMNS, "hour", predicted.alias("predicted_pickups"), "n_past"
    )
    hour_start = (origin + make_dt_interval(hours=col("hour"))).alias("hour_start")
    forecast = cell_hours.join(counts, [*_CELL_COLUMNS, "hour"], "left").fillna(
        {"n_pickups": 0}
    )
    forecast = forecast.select(
        *_CELL_COLUMNS, hour_start, "n_pickups", "predicted_pickups", "n_past"
    )
    forecast = stage(forecast, f"{output}/forecast")

    past_hours = 24 * datediff(lit(first_day), add_months(lit(first_day), -2))
    predictions = {
        "model_mse": col("predicted_pickups"),
        "baseline_mse": col("n_past") / past_hours,
    }
    errors = forecast.agg(
        *[
            avg((prediction - col("n_pickups")) ** 2).alias(name)
            for name, prediction in predictions.items()
        ]
    )
    publish_report(errors, f"{output}/errors", "Pickup forecast")
    return forecast.drop("n_past")
