"""Customer value metrics: lifetime value, RFM scores and cohort retention."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    months_between,
    posexplode,
    try_divide,
    zeroifnull,
)

from tillworks.functions.measures import line_revenue, money_sum, round_money
from tillworks.functions.times import truncate_to_month, timestamp_literal
from tillworks.operators.features import filter_customer_lines, recency_at
from tillworks.operators.ordering import with_descending_rank, with_prefix_sum
from tillworks.sources.frames import materialize

_NUM_GRADES = 5


def lifetime_totals(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, distinct orders and first and last purchase times per known customer."""
    revenue = money_sum(line_revenue())
    order_count = count_distinct("invoice_id")
    return (
        lines.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            revenue.alias("revenue"),
            order_count.alias("order_count"),
            try_divide(revenue, order_count).alias("mean_order_value"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )


def rank_by_lifetime_value(lines: DataFrame) -> DataFrame:
    """Return lifetime totals with each customer's `value_rank` by revenue; ties share a rank."""
    totals = lifetime_totals(lines)
    return with_descending_rank(
        totals, "value_rank", round_money("revenue"), "customer_id"
    )


def lifetime_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM features over all dated lines, as of the latest; `monetary` defaults to 0."""
    totals = materialize(
        lifetime_totals(filter_customer_lines(lines)).select(
            "customer_id",
            "last_purchase",
            col("order_count").alias("frequency"),
            zeroifnull("revenue").alias("monetary"),
        )
    )
    as_of = timestamp_literal(totals.agg(F.max("last_purchase")).first()[0])
    return totals.select("customer_id", recency_at(as_of), "frequency", "monetary")


def _quintile_boundaries(
    customers: DataFrame, metrics: list[Column]
) -> dict[int, list[float]]:
    """Return the exact thresholds to exceed for each higher quintile, keyed by metric index."""
    customer_count = customers.count()
    histogram = (
        customers.select(posexplode(array(*metrics)).alias("merit", "value"))
        .groupBy("merit", "value")
        .count()
    )
    # The prefix sum spans all metrics, so subtract the customer count for each preceding metric.
    num_below = col("before") - col("merit").cast("bigint") * customer_count
    boundary = col("step").cast("bigint") * customer_count
    boundary_rows = (
        with_prefix_sum(histogram, "before", "count", ["merit", "value"])
        .withColumn("step", explode(lit(list(range(1, _NUM_GRADES)))))
        .filter(
            (num_below * _NUM_GRADES < boundary)
            & (boundary <= (num_below + col("count")) * _NUM_GRADES)
        )
    )
    thresholds = defaultdict(list)
    for metric_index, value in boundary_rows.select("merit", "value").collect():
        thresholds[metric_index].append(value)
    return thresholds


def rfm_grades(lines: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on each RFM feature, by the fraction who rank strictly lower.

    Equal values get equal scores. Only the twelve quintile thresholds are collected, and scoring
    against them needs no shuffle, regardless of how many customers share a value.
    """
    customers = lifetime_rfm(lines).withColumn("monetary", round_money("monetary"))
    metrics = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    thresholds = _quintile_boundaries(customers, list(metrics.values()))
    scores = {
        name: sum(
            ((metric > threshold).cast("int") for threshold in thresholds[index]),
            lit(1),
        )
        for index, (name, metric) in enumerate(metrics.items())
    }
    return customers.withColumns(scores).withColumn("segment", concat_ws("", *scores))


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue by first-purchase-month cohort.

    Both windows run over monthly aggregates, so each window partition has at most one row per
    month.
    """
    customer_months = (
        filter_customer_lines(lines)
        .groupBy("customer_id", truncate_to_month("invoice_date").alias("month"))
        .agg(F.sum(line_revenue()).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    activity = customer_months.groupBy("cohort_month", "month").agg(
        count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )
