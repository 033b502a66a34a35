"""Predict trip duration from the start time and the pickup and dropoff locations."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    percentile,
    pmod,
    when,
)

from fareground.frames import cached, pushdown_barrier
from fareground.functions import clock, geo
from fareground.operators.aggregates import grouped_mean
from fareground.operators.trips import DROPOFF, PICKUP, measured
from fareground.scratch import materialize

MAX_DISTANCE_KM = 100
MAX_DURATION_S = 10_800

# Districts are grid cells about 5 km wide. The grid wraps around beyond the size of a city, so that invalid
# coordinates cannot increase feature cardinality.
_DISTRICTS_PER_DEGREE = 20
_DISTRICTS_PER_SIDE = 10
_DISTANCE_BINS_PER_LOG_UNIT = 16

_NUMERIC_FEATURES = ["log_km", "log_km_squared"]
_CATEGORICAL_FEATURES = ["time_slot", "from_district", "to_district"]


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep measured trips with a positive distance of up to 100 km and a duration of 1 second to 3 hours."""
    distance = F.col("distance_km")
    duration = F.col("duration_s")
    is_plausible = (
        (distance > 0)
        & (distance <= MAX_DISTANCE_KM)
        & duration.between(1, MAX_DURATION_S)
    )
    return pushdown_barrier(measured(trips)).filter(is_plausible)


def _with_features(trips: DataFrame) -> DataFrame:
    def district_id(coord_cols: tuple[str, str]) -> Column:
        x, y = (
            pmod(geo.grid_cell(col, _DISTRICTS_PER_DEGREE), _DISTRICTS_PER_SIDE)
            for col in coord_cols
        )
        return coalesce(x * _DISTRICTS_PER_SIDE + y, lit(0))

    log_km = log1p("distance_km")
    time_slot = hour("start_ts") + when(
        clock.day_of_week("start_ts") > 5, 24
    ).otherwise(0)
    features = [
        log_km,
        log_km * log_km,
        time_slot,
        district_id(PICKUP),
        district_id(DROPOFF),
    ]
    return trips.withColumns(
        dict(zip([*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES], features))
    )


def _build_regression_pipeline() -> Pipeline:
    encoded_cols = [f"{name}_indicators" for name in _CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=_CATEGORICAL_FEATURES,
                outputCols=encoded_cols,
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, *encoded_cols], outputCol="features"
            ),
            LinearRegression(
                labelCol="log_duration",
                weightCol="n_trips",
                solver="normal",
                regParam=1e-3,
                standardization=False,
            ),
        ]
    )


@dataclass(frozen=True)
class DurationModel:
    """Ridge regression on log trip duration.

    Distance, hour of day (weekday or weekend), and the pickup and dropoff districts have multiplicative effects
    on duration. ``median_s`` is the median training duration, used as the baseline prediction. Both fields are
    None if the training set was empty, in which case all predictions are null.
    """

    regression: PipelineModel | None
    median_s: float | None

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model on the output of ``filter_plausible_trips``.

        Trips with the same categorical features and distance bin are averaged into one weighted row,
        which bounds the cost of the regression regardless of the number of trips.
        """
        inputs = _with_features(trips).select(
            *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES, "duration_s"
        )
        distance_bin = floor(F.col("log_km") * _DISTANCE_BINS_PER_LOG_UNIT).alias(
            "band"
        )
        mean_cols = {name: name for name in (*_NUMERIC_FEATURES, "log_duration")}
        groups = grouped_mean(
            inputs.withColumn("log_duration", log("duration_s")),
            [*_CATEGORICAL_FEATURES, distance_bin],
            mean_cols,
        )
        with cached(inputs):
            # Durations are whole seconds up to three hours, so their histogram gives the exact median.
            histogram = inputs.groupBy("duration_s").count()
            median_s = histogram.agg(
                percentile("duration_s", 0.5, F.col("count"))
            ).first()[0]
            groups = materialize(groups, "trip-groups")
        return cls(
            None if median_s is None else _build_regression_pipeline().fit(groups),
            median_s,
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_s``, which depends only on the coordinates and ``start_ts``."""
        if self.regression is None:
            return trips.withColumn("predicted_s", lit(None).cast("double"))
        predicted_s = least(
            greatest(exp("prediction"), lit(1.0)), lit(float(MAX_DURATION_S))
        )
        scored = self.regression.transform(_with_features(trips))
        return scored.select(*trips.columns, predicted_s.alias("predicted_s"))

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the trip count and the mean absolute errors of the model and the median baseline."""
        return predictions.agg(
            count("*").alias("n_trips"),
            avg(F.abs(F.col("predicted_s") - F.col("duration_s"))).alias("model_mae_s"),
            avg(F.abs(F.col("duration_s") - self.median_s)).alias("baseline_mae_s"),
        )
