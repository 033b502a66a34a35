"""Complaint trends by product over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    month,
    trunc,
    when,
    year,
)

from fareground.functions.parsing import parse_date, parse_string
from fareground.sources.tables import read_table


def product_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per product and month, with monthly share, prior-year count and rolling 12-month total.

    No complaints are dropped. Those without a product are grouped under a null label, and those without a
    parseable date under a null month, whose prior-year count and rolling total are null.
    """
    label = parse_string(lower("product"))
    month_start = trunc(parse_date("date_received"), "month")
    grouped = read_table(spark, data_dir, "complaints").groupBy(
        label.alias("label"), month_start.alias("month_start")
    )
    # The windows run after aggregation, on one row per label and month.
    label_window = Window.partitionBy("label").orderBy(
        12 * year("month_start") + month("month_start")
    )
    total = F.sum("n_complaints")
    has_date = isnotnull("month_start")
    return grouped.agg(count("*").alias("n_complaints")).withColumns(
        {
            "month_share": col("n_complaints")
            / total.over(Window.partitionBy("month_start")),
            "n_year_before": when(
                has_date,
                coalesce(total.over(label_window.rangeBetween(-12, -12)), lit(0)),
            ),
            "n_last_12_months": when(
                has_date, total.over(label_window.rangeBetween(-11, 0))
            ),
        }
    )
