"""Evaluation of the trip duration model on a time-based train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareground.operators.duration_model import DurationModel, filter_plausible_trips
from fareground.plans.reporting import publish_report
from fareground.scratch import new_scratch_path
from fareground.sources.tables import read_table, stage


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: str = "2015-03-01",
) -> DataFrame:
    """Train on trips before the date ``test_from`` and predict the durations of trips on or after it.

    Writes ``predictions`` and ``errors`` under ``output``; ``errors`` holds the mean absolute error of the model
    and of a baseline that always predicts the training median.
    """
    output = output or new_scratch_path(spark, "durations")
    trips = read_table(spark, data_dir, "trips").drop("cost")
    is_test = col("start_ts") >= lit(test_from).cast("timestamp_ntz")
    model = DurationModel.fit(filter_plausible_trips(trips.filter(~is_test).drop("id")))
    scored = model.predict(filter_plausible_trips(trips.filter(is_test)))
    predictions = stage(
        scored.select("id", "start_ts", "distance_km", "duration_s", "predicted_s"),
        f"{output}/predictions",
    )
    publish_report(model.errors(predictions), f"{output}/errors", "Duration model")
    return predictions
