"""Compute the peak number of concurrent intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from fareground.functions.clock import calendar_date


def peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return each group's ``n_intervals``, ``peak`` concurrency and earliest peak timestamp, ``peak_ts``.

    Intervals are half-open, [start, end), and must end after they start. A sweep line partitioned by day avoids
    both a self-join and processing a whole group in one task: deltas are summed per timestamp, accumulated
    from zero within each day, and then offset by the number of intervals still open from earlier days.
    """

    def build_event(ts_col: str, delta: int) -> Column:
        return struct(col(ts_col).alias("instant"), lit(delta).alias("step"))

    def earliest_peak(concurrency: Column, ts_col: str) -> Column:
        return F.min(
            struct((-concurrency).alias("depth"), col(ts_col).alias("instant"))
        ).alias("best")

    events = intervals.select(
        *keys, inline(array(build_event(start_col, 1), build_event(end_col, -1)))
    )
    deltas = events.groupBy(*keys, "instant").agg(
        F.sum("step").alias("net"), count_if(col("step") > 0).alias("opened")
    )

    day_keys = [*keys, "day"]
    deltas = deltas.withColumn("day", calendar_date("instant"))
    deltas = deltas.withColumn(
        "level", F.sum("net").over(Window.partitionBy(*day_keys).orderBy("instant"))
    )
    daily_peaks = deltas.groupBy(*day_keys).agg(
        F.sum("net").alias("net"),
        F.sum("opened").alias("opened"),
        earliest_peak(col("level"), "instant"),
    )

    carryover = F.sum("net").over(Window.partitionBy(*keys).orderBy("day")) - col("net")
    daily_peaks = daily_peaks.withColumn("level", carryover - col("best.depth"))
    group_peaks = daily_peaks.groupBy(*keys).agg(
        F.sum("opened").alias("n_intervals"),
        earliest_peak(col("level"), "best.instant"),
    )
    return group_peaks.select(
        *keys,
        "n_intervals",
        (-col("best.depth")).alias("peak"),
        col("best.instant").alias("peak_ts")
    )
