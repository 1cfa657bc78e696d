"""Running aggregates over decoded order events.

Tasks pre-aggregate before the shuffle, so a hot key (day, category or invoice) sends only one
row per task to the state store. Only `windowed_volume` drops late events; the rest include them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    greatest,
    hll_sketch_estimate,
    lit,
    pmod,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    window,
)

from tillworks.functions.measures import (
    distinct_sketch,
    line_revenue,
    money_sum,
    coalesce_unknown,
)
from tillworks.functions.text import canonical_customer_id
from tillworks.functions.times import (
    from_instant,
    truncate_to_hour,
    seconds_between,
    to_instant,
)
from tillworks.operators.features import filter_customer_lines
from tillworks.operators.sales import filter_dated_lines
from tillworks.operators.skew import stream_lookup
from tillworks.operators.timeliness import ALLOWED_LATENESS, STREAM_LAG_TARGET
from tillworks.schemas import LINE_COLUMNS

# The relative standard deviation of the all-time order count.
ORDER_COUNT_ERROR = 0.05

_DEDUP_SALTS = 256


def _line_totals() -> list[Column]:
    return [
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        money_sum("revenue").alias("revenue"),
    ]


def all_time_totals(orders: DataFrame, rsd: float = ORDER_COUNT_ERROR) -> DataFrame:
    """Aggregate all messages into one row: approximate order count, exact revenue and items."""
    return orders.agg(
        approx_count_distinct("invoice_id", rsd).alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_items_sold"),
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """Compute the approximate order count and exact revenue and items per sale date.

    The batch job later overwrites the live metrics, so `streamed` preserves the streaming values.
    """
    return (
        filter_dated_lines(orders)
        .groupBy(to_date("invoice_date").alias("sale_date"))
        .agg(
            hll_sketch_estimate(distinct_sketch("invoice_id")).alias(
                "live_order_count"
            ),
            money_sum("revenue").alias("live_revenue_today"),
            F.sum("quantity").alias("live_items"),
        )
        .withColumn("streamed", struct("live_order_count", "live_revenue_today"))
    )


def windowed_volume(
    orders: DataFrame, lateness: timedelta = ALLOWED_LATENESS, width: str = "10 minutes"
) -> DataFrame:
    """Aggregate lines and gross revenue per event-time window; state expires after `lateness`."""
    return (
        filter_dated_lines(orders)
        .withColumn("event_time", to_instant(col("invoice_date")))
        .withWatermark("event_time", f"{lateness.total_seconds():.0f} seconds")
        .groupBy(window("event_time", width))
        .agg(
            count("*").alias("line_count"),
            F.sum(greatest("revenue", lit(0.0))).alias("gross_revenue"),
        )
        .select(
            from_instant(col("window.start")).alias("window_start"),
            "line_count",
            "gross_revenue",
        )
    )


def invoice_totals(orders: DataFrame) -> DataFrame:
    """Aggregate lines per invoice, with the order time and the first and last arrival times."""
    return (
        orders.filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            *_line_totals(),
            F.min("invoice_date").alias("ordered_at"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def category_totals(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute line count, units and revenue per sale hour and catalog category."""
    categories = catalog.select("product_id", "category")
    return (
        stream_lookup(
            filter_dated_lines(orders), categories, "product_id", spread_by="message_id"
        )
        .withColumn("category", coalesce_unknown("category"))
        .groupBy(truncate_to_hour("invoice_date").alias("sale_hour"), "category")
        .agg(*_line_totals())
    )


def arrival_lag(orders: DataFrame, target: timedelta = STREAM_LAG_TARGET) -> DataFrame:
    """Compute sale-to-arrival lag and SLA breach counts per arrival hour."""
    lag = col("lag")
    breach_count = count_if(lag >= target.total_seconds())
    return (
        orders.withColumn(
            "lag", seconds_between(col("invoice_date"), col("arrived_at"))
        )
        .groupBy(truncate_to_hour("arrived_at").alias("arrival_hour"))
        .agg(
            count("*").alias("messages"),
            count_if(lag.isNull()).alias("undated"),
            breach_count.alias("breaches"),
            avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            (breach_count == 0).alias("sla_met"),
        )
    )


def deduplicate_lines(orders: DataFrame) -> DataFrame:
    """Deduplicate lines that have an invoice ID and date, adding the first-seen date as `seen_on`.

    State holds only each line's SHA-256, regardless of description length. Deduplication runs in
    two stages, first per salt and then globally, so a heavily duplicated line doesn't cause skew.
    """
    # Adding zero normalizes a price of -0.0 to 0.0, so that equal prices hash the same.
    line = struct(*LINE_COLUMNS).withField("price", col("price") + 0.0)
    digest = unhex(sha2(to_json(line), 256))
    salted_df = orders.dropna(subset=["invoice_id", "invoice_date"]).select(
        *LINE_COLUMNS,
        to_date("arrived_at").alias("seen_on"),
        pmod(F.hash("message_id"), lit(_DEDUP_SALTS)).alias("salt"),
    )
    # Digests don't compress, so repartition by the expression and add the column after the shuffle.
    return (
        salted_df.repartition(digest, "salt")
        .withColumn("digest", digest)
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .select(*LINE_COLUMNS, line_revenue().alias("revenue"), "seen_on")
    )


def select_purchases(lines: DataFrame) -> DataFrame:
    """Select running feature inputs from batch or streamed lines, with canonical customer IDs."""
    return (
        filter_customer_lines(lines)
        .filter(col("invoice_id").isNotNull())
        .select(
            canonical_customer_id(col("customer_id")).alias("customer_id"),
            "invoice_id",
            col("invoice_date").alias("last_purchase"),
            line_revenue().alias("monetary"),
        )
    )


def streamed_purchases(orders: DataFrame) -> DataFrame:
    """In update mode, emit each purchasing customer's streamed totals with a null `invoice_id`,
    plus one row per invoice in the micro-batch where it first appears.

    `current_timestamp` is constant within a micro-batch and preserved on replay, so an invoice is
    new if and only if its minimum and maximum batch timestamps are equal.
    """
    rollup_key = explode(array("invoice_id", lit(None)))
    return (
        select_purchases(orders)
        .withColumns({"invoice_id": rollup_key, "clock": current_timestamp()})
        .groupBy("customer_id", "invoice_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("monetary").alias("monetary"),
            (F.min("clock") == F.max("clock")).alias("is_new"),
        )
        .filter(col("invoice_id").isNull() | col("is_new"))
    )


def serving_figures(responses: DataFrame) -> DataFrame:
    """Compute requests, rejections, predicted churners and mean probability per hour received."""
    return responses.groupBy(
        truncate_to_hour("received_at").alias("received_hour")
    ).agg(
        count("*").alias("requests"),
        count_if(~col("valid")).alias("rejected"),
        count_if(col("churn_label") == 1).alias("predicted_churners"),
        avg("churn_probability").alias("mean_probability"),
    )
