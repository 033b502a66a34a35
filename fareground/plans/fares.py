"""Vendor tariff estimation and overcharge detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from fareground.functions.numeric import is_finite
from fareground.operators import trips as ops
from fareground.operators.joins import join_null_safe
from fareground.operators.robust_fit import fitted_value, fit_lad_regression
from fareground.scratch import materialize, new_scratch_path
from fareground.sources.tables import read_trip_tables, write_parquet


def vendor_fare_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, min_trips: int = 30
) -> DataFrame:
    """Fit each vendor's tariff on its plausible trips and count those costing more than twice the fitted price.

    The fit minimizes mean absolute error to within a cent. Vendors with fewer than ``min_trips`` trips get no
    tariff. Overcharged trips are written to ``output``, where each row represents ``n_pairs`` identical rows.
    """
    km, cost = col("distance_km"), col("cost")
    is_plausible = (
        is_finite(cost)
        & (cost > 0)
        & (km > 0)
        & (km <= 100)
        & col("duration_s").between(1, 10_800)
    )
    pairs = ops.join_trip_metrics_with_vendors(
        *read_trip_tables(spark, data_dir)
    ).filter(is_plausible)
    pairs = materialize(
        pairs.select("id", "vendor", "distance_km", "duration_s", "cost", "n_pairs"),
        "fares",
    )

    features = {
        "base_fare": lit(1.0),
        "per_km": km,
        "per_minute": col("duration_s") / 60,
    }
    tariffs = fit_lad_regression(
        pairs, "vendor", list(features.values()), "cost", "n_pairs", min_trips
    )
    priced = join_null_safe(pairs, broadcast(tariffs), ["vendor"], "left")
    priced = priced.withColumn("price", fitted_value(list(features.values())))
    is_overcharged = cost > 2 * col("price")
    n_pairs = col("n_pairs")
    write_parquet(
        priced.filter(is_overcharged).drop("coefficients"),
        output or new_scratch_path(spark, "overcharged"),
    )
    return priced.groupBy("vendor").agg(
        F.sum(n_pairs).alias("n_trips"),
        *[
            F.max(col("coefficients")[index]).alias(name)
            for index, name in enumerate(features)
        ],
        (F.sum(F.abs(cost - col("price")) * n_pairs) / F.sum(n_pairs)).alias(
            "mean_abs_error"
        ),
        F.sum(is_overcharged.cast("int") * n_pairs).alias("n_overcharged"),
    )
