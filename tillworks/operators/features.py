"""Recency, frequency and monetary (RFM) features and churn labels, without target leakage.

Features use only lines before the cutoff, and labels use only lines after it. Lines exactly at the
cutoff are excluded from both. Duplicates and returns count like any other purchase.
"""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.functions.measures import line_revenue, money_sum, settled
from tillworks.functions.times import truncate_to_month, add_days, timestamp_literal
from tillworks.operators.skew import lookup

# Hold out the last 180 days. A customer with no purchase in the first 90 of them has churned.
HOLDOUT_DAYS = 180
HORIZON_DAYS = 90

RFM = ("recency_days", "frequency", "monetary")
EXTENDED_FEATURES = (*RFM, "categories", "return_rate")


def filter_customer_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null customer ID and invoice date."""
    return lines.filter(
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )


def get_latest_purchase_time(lines: DataFrame) -> datetime | None:
    """Return the timestamp of the latest sale to a known customer, or None if there is none.

    The value is collected because filters on a literal can be pushed down to the scan, while
    filters on a joined value cannot.
    """
    return filter_customer_lines(lines).agg(F.max("invoice_date")).first()[0]


def get_holdout_cutoff(
    lines: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> datetime | None:
    """Return the training cutoff: the latest purchase minus the holdout, keeping time of day."""
    latest = get_latest_purchase_time(lines)
    return latest and latest - timedelta(days=holdout_days)


def get_current_cutoff(lines: DataFrame) -> datetime | None:
    """Return the cutoff for current features: the midnight after the latest purchase."""
    latest = get_latest_purchase_time(lines)
    return latest and datetime.combine(latest.date() + timedelta(days=1), time.min)


def _rfm_aggregates(before_cutoff: Column) -> list[Column]:
    return [
        F.max(when(before_cutoff, col("invoice_date"))).alias("last_purchase"),
        count_distinct(when(before_cutoff, col("invoice_id"))).alias("frequency"),
        money_sum(when(before_cutoff, line_revenue())).alias("monetary"),
    ]


def recency_at(as_of: Column) -> Column:
    """Return the number of calendar days from `last_purchase` to `as_of`."""
    return datediff(to_date(as_of), to_date("last_purchase")).alias("recency_days")


def _churn_label(cutoff: Column, horizon_days: Column | int) -> Column:
    is_retained = col("next_purchase") <= add_days(cutoff, horizon_days)
    return when(is_retained, 0).otherwise(1).alias("churned")


def rfm_features(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Compute `last_purchase` and RFM features for each customer with a line before the cutoff."""
    cutoff_ts = timestamp_literal(cutoff)
    return (
        filter_customer_lines(lines)
        .filter(col("invoice_date") < cutoff_ts)
        .groupBy("customer_id")
        .agg(*_rfm_aggregates(lit(True)))
        .select(
            "customer_id",
            "last_purchase",
            recency_at(cutoff_ts),
            "frequency",
            "monetary",
        )
    )


def current_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM features for all customers as of the current cutoff."""
    return rfm_features(lines, get_current_cutoff(lines))


def _rfm_with_next_purchase(
    lines: DataFrame, cutoff: Column, horizon_days: int, *extra_features: Column
) -> DataFrame:
    """Compute RFM features and the `next_purchase` after the cutoff in a single aggregation."""
    sold_at = col("invoice_date")
    next_purchase = F.min(when(sold_at > cutoff, sold_at)).alias("next_purchase")
    return (
        filter_customer_lines(lines)
        .filter(sold_at <= add_days(cutoff, horizon_days))
        .groupBy("customer_id")
        .agg(*_rfm_aggregates(sold_at < cutoff), next_purchase, *extra_features)
        .filter(col("last_purchase").isNotNull())
        .select("*", recency_at(cutoff))
    )


def labelled_features(
    lines: DataFrame, cutoff: datetime | None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute RFM features and `churned`: 1 if no line is in (cutoff, cutoff + horizon], else 0."""
    cutoff_ts = timestamp_literal(cutoff)
    customers = _rfm_with_next_purchase(lines, cutoff_ts, horizon_days)
    return customers.select("customer_id", *RFM, _churn_label(cutoff_ts, horizon_days))


def labelled_features_by_horizon(
    lines: DataFrame, cutoff: datetime | None, horizons: Sequence[int]
) -> DataFrame:
    """Compute labelled features for each `horizon_days` from a single aggregation."""
    cutoff_ts = timestamp_literal(cutoff)
    return (
        _rfm_with_next_purchase(lines, cutoff_ts, max(horizons))
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .select(
            "horizon_days",
            "customer_id",
            *RFM,
            _churn_label(cutoff_ts, col("horizon_days"))
        )
    )


def extended_features(
    lines: DataFrame,
    catalog: DataFrame,
    cutoff: datetime | None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute labelled features plus the number of `categories` bought and the `return_rate`."""
    cutoff_ts = timestamp_literal(cutoff)
    before_cutoff = col("invoice_date") < cutoff_ts
    return_rate = try_divide(
        count_if(before_cutoff & (col("quantity") < 0)), count_if(before_cutoff)
    )
    # A second distinct count in the same aggregation would triple its input rows.
    categories = catalog.select("product_id", "category")
    category_counts = (
        lookup(
            filter_customer_lines(lines).filter(before_cutoff),
            categories,
            ["product_id"],
            "inner",
        )
        .groupBy("customer_id")
        .agg(count_distinct("category").alias("categories"))
    )
    return (
        _rfm_with_next_purchase(
            lines, cutoff_ts, horizon_days, return_rate.alias("return_rate")
        )
        .join(category_counts, "customer_id", "left")
        .withColumn("categories", zeroifnull("categories"))
        .select(
            "customer_id", *EXTENDED_FEATURES, _churn_label(cutoff_ts, horizon_days)
        )
    )


def churn_rate(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `customers` and `churners` and compute the `churn_rate` for each group."""
    return labelled_df.groupBy(*by).agg(
        count("*").alias("customers"),
        count_if(col("churned") == 1).alias("churners"),
        avg("churned").alias("churn_rate"),
    )


def _monthly_customer_activity(lines: DataFrame) -> DataFrame:
    """Aggregate activity by customer and month, counting each invoice in its first month only."""
    sold_at = col("invoice_date")
    month = truncate_to_month(sold_at)
    invoice_months = lines.groupBy(
        "customer_id", "invoice_id", month.alias("month")
    ).agg(
        F.min(sold_at).alias("first_sale"),
        F.min(when(sold_at > month.cast("timestamp_ntz"), sold_at)).alias(
            "first_after_start"
        ),
        F.max(sold_at).alias("last_purchase"),
        F.sum(line_revenue()).alias("revenue"),
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_id"))
    return (
        invoice_months.withColumn("is_new", col("month") == first_month)
        .groupBy("customer_id", "month")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.min("first_after_start").alias("first_after_start"),
            F.max("last_purchase").alias("last_purchase"),
            count_if("is_new").alias("new_invoices"),
            F.sum("revenue").alias("revenue"),
        )
    )


def monthly_snapshots(lines: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Compute labelled features at each month start followed by a full horizon of data.

    Lines are pre-aggregated by customer and month, so each window partition has at most one row
    per month. Each active month is then forward-filled to every cutoff up to and including the
    start of the next active month.
    """
    last_cutoff = truncate_to_month(
        add_days(timestamp_literal(get_latest_purchase_time(lines)), -horizon_days)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cumulative_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    first_cutoff = add_months("month", 1)
    cutoffs = sequence(
        first_cutoff, least("next_month", last_cutoff), expr("INTERVAL 1 MONTH")
    )
    cutoff = col("cutoff_date").cast("timestamp_ntz")
    # Use the first sale of the next active month, unless it falls exactly on the cutoff.
    next_purchase = when(col("next_sale") > cutoff, col("next_sale")).otherwise(
        col("sale_after_next_start")
    )
    return (
        _monthly_customer_activity(filter_customer_lines(lines))
        .select(
            "customer_id",
            "month",
            "last_purchase",
            F.sum("new_invoices").over(cumulative_window).alias("frequency"),
            settled(F.sum("revenue").over(cumulative_window)).alias("monetary"),
            lead("month").over(customer_window).alias("next_month"),
            lead("first_sale").over(customer_window).alias("next_sale"),
            coalesce(
                lead("first_after_start").over(customer_window),
                lead("first_sale", 2).over(customer_window),
            ).alias("sale_after_next_start"),
        )
        .withColumn("cutoff_date", explode(when(first_cutoff <= last_cutoff, cutoffs)))
        .withColumn("next_purchase", next_purchase)
        .select(
            "cutoff_date",
            "customer_id",
            recency_at(cutoff),
            "frequency",
            "monetary",
            _churn_label(cutoff, horizon_days),
        )
    )
