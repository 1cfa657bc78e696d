"""Reconcile sales data between streaming and batch pipelines, and between layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, zeroifnull

from tillworks.functions.measures import line_revenue, round_money

# Daily revenues match if they differ by less than half a cent.
REVENUE_TOLERANCE = 0.005

_LIVE_TO_BATCH_COLUMNS = {
    "live_order_count": "total_orders",
    "live_revenue_today": "total_revenue",
    "live_items": "total_items_sold",
}


def reconcile_daily_totals(
    live_totals: DataFrame,
    batch_totals: DataFrame,
    tolerance: float = REVENUE_TOLERANCE,
) -> DataFrame:
    """Full-join live and batch daily totals, adding `status`, revenue gap and corrected revenue."""
    live_df = live_totals.select(
        "sale_date",
        "live_order_count",
        zeroifnull("live_revenue_today").alias("live_revenue"),
    )
    batch_df = batch_totals.select(
        "sale_date",
        col("total_orders").alias("batch_order_count"),
        zeroifnull("total_revenue").alias("batch_revenue"),
    )
    revenue_gap = round_money(col("live_revenue") - col("batch_revenue"))
    status = (
        when(col("live_revenue").isNull(), "batch_only")
        .when(col("batch_revenue").isNull(), "live_only")
        .when(F.abs(revenue_gap) < tolerance, "match")
        .otherwise("drift")
    )
    return batch_df.join(live_df, "sale_date", "full").select(
        "sale_date",
        status.alias("status"),
        "batch_order_count",
        "live_order_count",
        "batch_revenue",
        "live_revenue",
        revenue_gap.alias("revenue_gap"),
        coalesce("batch_revenue", "live_revenue").alias("corrected_revenue"),
    )


def apply_batch_overrides(
    live_totals: DataFrame, batch_totals: DataFrame, how: str
) -> DataFrame:
    """Override live daily metrics with batch values where available, flagging with `is_change`.

    `how` is 'left' to keep the streaming dates or 'right' to keep the batch dates. The `streamed`
    column is passed through unchanged.
    """
    live_metrics = struct(*_LIVE_TO_BATCH_COLUMNS)
    batch_metrics = struct(
        *(
            col(batch_col).alias(live_col)
            for live_col, batch_col in _LIVE_TO_BATCH_COLUMNS.items()
        )
    )
    return (
        live_totals.join(
            batch_totals.select("sale_date", batch_metrics.alias("batch")),
            "sale_date",
            how,
        )
        .withColumn("figures", coalesce("batch", live_metrics))
        .select(
            "sale_date",
            "figures.*",
            "streamed",
            (col("figures") != live_metrics).alias("is_change"),
        )
    )


def find_invoice_mismatches(live_lines: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Return invoices whose line count or revenue differs between streaming and batch."""

    def tag_source(lines: DataFrame, is_live: bool) -> DataFrame:
        return lines.filter(col("invoice_id").isNotNull()).select(
            "invoice_id", lit(is_live).alias("is_live"), line_revenue().alias("revenue")
        )

    live_flag = col("is_live")
    revenue = col("revenue")
    invoices = (
        tag_source(live_lines, True)
        .union(tag_source(batch_lines, False))
        .groupBy("invoice_id")
        .agg(
            count_if(~live_flag).alias("batch_lines"),
            count_if(live_flag).alias("live_lines"),
            round_money(zeroifnull(F.sum(when(~live_flag, revenue)))).alias(
                "batch_revenue"
            ),
            round_money(zeroifnull(F.sum(when(live_flag, revenue)))).alias(
                "live_revenue"
            ),
        )
    )
    status = (
        when(col("live_lines") == 0, "batch_only")
        .when(col("batch_lines") == 0, "live_only")
        .when(col("batch_lines") != col("live_lines"), "lines_differ")
        .when(col("batch_revenue") != col("live_revenue"), "revenue_differs")
    )
    return invoices.select(
        "invoice_id", status.alias("status"), *invoices.columns[1:]
    ).filter(col("status").isNotNull())


def reconcile_row_counts(
    landing: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count each layer's rows per `ds`, with a `status` identifying where the counts diverge.

    Silver should contain all bronze rows with a non-null invoice. Its count is lower if a load
    skipped lines that were already present.
    """
    layers = {
        "landed_rows": landing,
        "bronze_rows": bronze,
        "invoiced_rows": bronze.filter(col("invoice").isNotNull()),
        "silver_rows": silver,
    }
    tagged_dfs = (
        df.select("ds", lit(name).alias("layer")) for name, df in layers.items()
    )
    counts = (count_if(col("layer") == name).alias(name) for name in layers)
    status = (
        when(col("bronze_rows") + col("silver_rows") == 0, "not_loaded")
        .when(col("bronze_rows") != col("landed_rows"), "bronze_differs")
        .when(col("silver_rows") != col("invoiced_rows"), "silver_differs")
        .otherwise("complete")
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("ds")
        .agg(*counts)
        .withColumn("status", status)
    )
