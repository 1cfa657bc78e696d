"""Approximate dashboard metrics using mergeable sketches. Sketches shuffle only kilobytes,
whereas exact counts would shuffle every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    explode,
    get,
    grouping_id,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
)

from tillworks.functions.measures import (
    distinct_sketch,
    line_revenue,
    money_sum,
    coalesce_unknown,
    estimate_union_cardinality,
)
from tillworks.functions.times import truncate_to_month
from tillworks.operators.features import filter_customer_lines
from tillworks.sources.frames import materialize

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def order_rollup(lines: DataFrame) -> DataFrame:
    """Compute approximate order counts and exact revenue and items over a month-by-country cube.

    Only the finest grain scans the lines; coarser grains merge its sketches.
    """
    finest_grain = (
        lines.groupBy(truncate_to_month("invoice_date").alias("sale_month"), "country")
        .agg(
            distinct_sketch("invoice_id").alias("orders"),
            F.sum(line_revenue()).alias("revenue"),
            F.sum("quantity").alias("items"),
        )
        .withColumns(
            {
                "sale_month": coalesce_unknown(date_format("sale_month", "yyyy-MM")),
                "country": coalesce_unknown("country"),
            }
        )
    )
    grain = get(
        lit(["month_country", "month", "country", "total"]), col("level").cast("int")
    )
    return (
        finest_grain.cube("sale_month", "country")
        .agg(
            grouping_id().alias("level"),
            estimate_union_cardinality("orders").alias("total_orders"),
            money_sum("revenue").alias("total_revenue"),
            F.sum("items").alias("total_items_sold"),
        )
        .select(grain.alias("grain"), "*")
        .fillna("all", subset=["sale_month", "country"])
        .drop("level")
    )


def order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the exact order count and approximate order value percentiles for each month."""
    orders = (
        lines.dropna(subset=["invoice_date", "quantity", "price"])
        .groupBy("invoice_id")
        .agg(
            F.min("invoice_date").alias("ordered_at"),
            money_sum(line_revenue()).alias("value"),
        )
    )
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return orders.groupBy(truncate_to_month("ordered_at").alias("sale_month")).agg(
        count("*").alias("order_count"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def active_customers(
    lines: DataFrame, window_days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Return each calendar day's line count and approximate active customers per trailing window.

    The lines are scanned once to build daily sketches, which are then merged for each window.
    """
    daily = materialize(
        filter_customer_lines(lines)
        .groupBy(to_date("invoice_date").alias("day"))
        .agg(count("*").alias("lines"), distinct_sketch("customer_id").alias("buyers"))
    )
    date_spine = daily.agg(sequence(F.min("day"), F.max("day")).alias("dates")).select(
        explode("dates").alias("report_date")
    )
    offset = col("age")
    exploded = daily.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    return (
        date_spine.join(exploded, col("report_date") == date_add("day", offset), "left")
        .groupBy("report_date")
        .agg(
            F.sum(when(offset == 0, col("lines")).otherwise(0)).alias("line_count"),
            *(
                estimate_union_cardinality(when(offset < days, col("buyers"))).alias(
                    f"active_{days}"
                )
                for days in window_days
            ),
        )
    )
