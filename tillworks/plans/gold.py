"""Build and maintain the gold tables that dashboards read."""

import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.operators import (
    conform,
    dedup,
    features,
    history,
    quality,
    reconcile,
    sales,
    star,
)
from tillworks.operators.merge import merge_upsert
from tillworks.plans.customers import AccountHistory, account_table
from tillworks.reporting import require_all_passed
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.frames import materialized
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import Table
from tillworks.sources.upserts import KeyedTable
from tillworks.streaming import live_tables
from tillworks.streaming.live_tables import DAILY_METRICS

_FACT_SCHEMA = (
    "invoice_id string, product_id string, customer_id string, invoice_date timestamp_ntz, "
    "quantity int, price double, revenue double, version_from timestamp_ntz, "
    "version_country string, customer_key string, product_key string, sale_month date"
)


def get_table(lake: Lakehouse, name: str) -> Table | KeyedTable:
    """Return a gold table by name. Reading an upserted table returns only its current rows."""
    keyed_tables = [
        *(live_table.table(lake) for live_table in live_tables.ALL_TABLES),
        DAILY_METRICS.batch_figures(lake),
        account_table(lake),
        AccountHistory(lake).dimension,
    ]
    gold_table = lake.gold(name)
    return next(
        (table for table in keyed_tables if table.stored.path == gold_table.path),
        gold_table,
    )


def fact_table(lake: Lakehouse) -> Table:
    """Return the order fact table, partitioned by sale month."""
    return lake.gold("fact_orders", _FACT_SCHEMA, partition_by=["sale_month"])


def store_deduplicated_lines(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Write a copy of silver with duplicate and reloaded lines removed."""
    return lake.beside_silver("distinct_transactions").replace(
        dedup.deduplicate_lines(lines)
    )


def store_churn_features(lake: Lakehouse) -> DataFrame:
    """Write the feature table: RFM before the holdout cutoff, and the churn label after it."""
    lines = lake.silver.lines()
    labelled = features.labelled_features(lines, features.get_holdout_cutoff(lines))
    return lake.gold("churn_features").replace(labelled)


def store_customer_dimension(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the SCD Type 2 customer dimension."""
    versions = history.build_scd2_versions(history.sale_observations(lines))
    return lake.gold("dim_customer").replace(star.build_customer_dimension(versions))


def store_product_dimension(
    lake: Lakehouse, source_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Overwrite the product dimension using the output of `star.select_product_source_lines`."""
    return lake.gold("dim_product").replace(
        star.build_product_dimension(source_lines, catalog)
    )


def _store_products(lake: Lakehouse, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write the product dimension and save its source lines for incremental updates."""
    source_lines = lake.beside_silver("product_lines").replace(
        star.select_product_source_lines(lines)
    )
    return store_product_dimension(lake, source_lines, catalog)


def store_order_fact(
    lake: Lakehouse, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Overwrite the order fact table."""
    return fact_table(lake).replace(star.build_order_fact(lines, customers))


def _validate_dimension_keys(customers: DataFrame, products: DataFrame) -> None:
    keys = {
        "dim_customer.customer_key": customers.select("customer_key"),
        "dim_product.product_key": products.select("product_key"),
    }
    require_all_passed(
        "Dimension keys", quality.run_key_tests(keys).collect(), "passed"
    )


def _store_dimensions(
    lake: Lakehouse, lines: DataFrame, catalog: DataFrame
) -> list[DataFrame]:
    dimensions = run_concurrently(
        lake.spark,
        [
            lambda: store_customer_dimension(lake, lines),
            lambda: _store_products(lake, lines, catalog),
        ],
    )
    _validate_dimension_keys(*dimensions)
    return dimensions


def refresh_star(lake: Lakehouse, catalog: DataFrame) -> DataFrame:
    """Rebuild the dimensions, the deduplicated fact and the monthly mart, and return the mart.

    If a dimension key is null or duplicated, the refresh fails before the fact is overwritten.
    """
    # Build the dimensions directly from silver: duplicates don't affect them, and each invoice's
    # lines are still co-located there.
    lines = lake.silver.lines()
    deduplicated_lines, (customers, products) = run_concurrently(
        lake.spark,
        [
            lambda: store_deduplicated_lines(lake, lines),
            lambda: _store_dimensions(lake, lines, catalog),
        ],
    )
    fact = store_order_fact(lake, deduplicated_lines, customers)
    return lake.gold("monthly_sales").replace(
        star.monthly_mart(fact, customers, products)
    )


def build_star(lake: Lakehouse, catalog: DataFrame) -> None:
    """Build the dimensions and fact from all silver lines, as the baseline for `update_star`."""
    lines = lake.silver.lines()
    customers, _ = _store_dimensions(lake, lines, catalog)
    store_order_fact(lake, lines, customers)


def _update_customer_dimension(
    lake: Lakehouse, new_lines: DataFrame, recent_lines: DataFrame
) -> DataFrame:
    table = lake.gold("dim_customer")
    existing = table.read()
    with materialized(
        history.earliest_observations(history.sale_observations(new_lines))
    ) as rebuild_from:
        versions = history.rebuild_affected_versions(
            existing, history.sale_observations(recent_lines), rebuild_from
        )
        merged = merge_upsert(
            existing, star.build_customer_dimension(versions), ["customer_id"]
        )
        with materialized(merged) as customers:
            return table.replace(customers)


def _update_product_dimension(
    lake: Lakehouse, new_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    existing = lake.beside_silver("product_lines").read()
    with materialized(existing.union(new_lines.select(*existing.columns))) as lines:
        return _store_products(lake, lines, catalog)


def update_star(lake: Lakehouse, catalog: DataFrame, run_dates: Sequence[date]) -> None:
    """Incrementally apply the run dates' silver loads to the star schema, matching a full rebuild.

    A late-arriving line can move later facts to another customer version, so the fact is rewritten
    from the month of the oldest new line. Earlier months are neither read nor written. Rerunning a
    date is idempotent, and a missing or partially written star schema is rebuilt from scratch.
    """
    tables = [lake.beside_silver("product_lines"), fact_table(lake)]
    tables += map(lake.gold, ("dim_customer", "dim_product"))
    if not all(files.is_complete(lake.spark, table.path) for table in tables):
        build_star(lake, catalog)
        return
    new_lines = lake.silver.daily.read_dates(
        set(run_dates) & set(lake.silver.daily.run_dates())
    )
    recent_lines = lake.silver.lines_since(sales.get_first_sale_month(new_lines))
    customers, products = run_concurrently(
        lake.spark,
        [
            lambda: _update_customer_dimension(lake, new_lines, recent_lines),
            lambda: _update_product_dimension(lake, new_lines, catalog),
        ],
    )
    _, fact = run_concurrently(
        lake.spark,
        [
            lambda: _validate_dimension_keys(customers, products),
            lambda: star.build_order_fact(recent_lines, customers),
        ],
    )
    fact_table(lake).replace_partitions(fact)


def read_star(lake: Lakehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the order fact, customer dimension and product dimension."""
    fact_table(lake).require()
    customers, products = (
        lake.gold(name).read() for name in ("dim_customer", "dim_product")
    )
    return fact_table(lake).read(), customers, products


def check_star_integrity(lake: Lakehouse) -> DataFrame:
    """Check the star schema's referential integrity, which an interrupted refresh can break."""
    return star.integrity_report(*read_star(lake))


def refresh_daily_sales(lake: Lakehouse) -> DataFrame:
    """Recompute the authoritative daily sales totals from all of bronze."""
    files.require(lake.spark, lake.bronze.path, "bronze")
    lines = conform.parse_raw_lines(lake.bronze.read())
    return lake.gold("daily_sales").replace(sales.daily_totals(lines))


def reconcile_live_totals(
    lake: Lakehouse,
    batch_totals: DataFrame,
    tolerance: float = reconcile.REVENUE_TOLERANCE,
) -> DataFrame:
    """Write a reconciliation report, then override the streaming daily totals with batch totals.

    Days present only in the stream are unchanged. The batch totals are also stored separately and
    take precedence in the stream from then on, so a late message cannot undo the override. The
    comparison always uses the original streamed totals, so rerunning is idempotent.
    """
    live_table = DAILY_METRICS.table(lake)
    batch_table = DAILY_METRICS.batch_figures(lake)
    existing = live_table.read()
    stream_totals = existing.filter(col("streamed").isNotNull()).select(
        "sale_date", "streamed.*"
    )
    comparison = reconcile.reconcile_daily_totals(
        stream_totals, batch_totals, tolerance
    )
    report, _ = run_concurrently(
        lake.spark,
        [
            lambda: lake.gold("stream_batch_reconciliation").replace(comparison),
            lambda: batch_table.upsert(batch_totals, batch=time.time_ns()),
        ],
    )
    live_table.upsert(
        reconcile.apply_batch_overrides(existing, batch_totals, "right").filter(
            "is_change"
        )
    )
    return report
