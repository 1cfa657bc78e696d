"""Exact sales marts: totals by day, month and product.

Distinct counts are planned as a grouping on the key and the counted value together, so the lines
of a dominant day, product or country spread over all tasks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from tillworks.functions.measures import (
    line_revenue,
    money_sum,
    coalesce_unknown,
    round_money,
)
from tillworks.functions.times import truncate_to_month
from tillworks.operators.ordering import top_n_per_group


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """The lines that have a sale time."""
    return lines.filter(col("invoice_date").isNotNull())


def get_first_sale_month(lines: DataFrame) -> date:
    """The month of the oldest sale, or the last possible date if no line is dated."""
    return lines.agg(F.min(truncate_to_month("invoice_date"))).first()[0] or date.max


def line_totals(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Lines, distinct orders, units and revenue per group."""
    return lines.groupBy(*by).agg(
        count("*").alias("line_count"),
        count_distinct("invoice_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Distinct orders, revenue, items and lines per day of sale."""
    return (
        filter_dated_lines(lines)
        .groupBy(to_date("invoice_date").alias("sale_date"))
        .agg(
            count_distinct("invoice_id").alias("total_orders"),
            money_sum(line_revenue()).alias("total_revenue"),
            F.sum("quantity").alias("total_items_sold"),
            count("*").alias("line_count"),
        )
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Revenue, orders, units and customers per month, with the change from the month before."""
    # Two distinct counts triple the rows that they read, so invoices are collapsed first.
    months = (
        filter_dated_lines(lines)
        .groupBy(
            truncate_to_month("invoice_date").alias("sale_month"),
            "customer_id",
            "invoice_id",
        )
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
        .groupBy("sale_month")
        .agg(
            money_sum("revenue").alias("revenue"),
            count_distinct("invoice_id").alias("order_count"),
            F.sum("units").alias("units"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    # Each month is also sent to its successor. A self-join would read the lines a second time.
    measures = ["revenue", "order_count", "units", "customers"]
    own = col("months_on") == 0
    paired = (
        months.withColumn("months_on", explode(lit([0, 1])))
        .groupBy(add_months("sale_month", "months_on").alias("sale_month"))
        .agg(
            *(F.max(when(own, col(name))).alias(name) for name in measures),
            F.max(when(~own, col("revenue"))).alias("previous"),
        )
        .filter(col("order_count").isNotNull())
    )
    change = col("revenue") - col("previous")
    return paired.select(
        "sale_month",
        *measures,
        change.alias("revenue_change"),
        try_divide(change, F.abs("previous")).alias("growth_rate"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Units sold and returned, revenue, orders, buyers and return rate per product."""
    sold = lines.filter(col("product_id").isNotNull())
    quantity = col("quantity").cast("bigint")
    # Two distinct counts in one aggregation would triple the lines and widen every one of them.
    orders = sold.groupBy("product_id").agg(
        count_distinct("invoice_id").alias("order_count")
    )
    totals = sold.groupBy("product_id").agg(
        F.sum(greatest(quantity, lit(0))).alias("units_sold"),
        F.sum(greatest(-quantity, lit(0))).alias("units_returned"),
        money_sum(line_revenue()).alias("revenue"),
        count_distinct("customer_id").alias("customers"),
    )
    return totals.join(orders, "product_id").select(
        "product_id",
        "units_sold",
        "units_returned",
        "revenue",
        "order_count",
        "customers",
        try_divide("units_returned", "units_sold").alias("return_rate"),
    )


def top_products(lines: DataFrame, limit: int = 10) -> DataFrame:
    """The products with the most revenue in each country and month."""
    products = (
        lines.dropna(subset=["product_id", "invoice_date", "quantity", "price"])
        .groupBy(
            coalesce_unknown("country").alias("country"),
            truncate_to_month("invoice_date").alias("sale_month"),
            "product_id",
        )
        .agg(
            round_money(F.sum(line_revenue())).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    order = [desc("revenue"), "product_id"]
    return top_n_per_group(products, ["country", "sale_month"], order, limit).select(
        "country", "sale_month", "place", "product_id", "revenue", "units"
    )
