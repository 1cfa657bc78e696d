"""Monthly product totals, refreshed incrementally from daily silver loads."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillworks.functions.measures import line_revenue, money_sum, coalesce_unknown
from tillworks.functions.times import date_literal, is_in_dates, truncate_to_month
from tillworks.operators import sales
from tillworks.sources import files
from tillworks.sources.frames import materialize
from tillworks.sources.lakehouse import Lakehouse

_GRAIN = ("sale_month", "product_id")
_MEASURES = ("line_count", "order_count", "units", "revenue")


def _with_grain(lines_df: DataFrame) -> DataFrame:
    return sales.filter_dated_lines(lines_df).withColumns(
        {
            "sale_month": truncate_to_month("invoice_date"),
            "product_id": coalesce_unknown("product_id"),
        }
    )


def _totals_per_load(lines_df: DataFrame) -> DataFrame:
    """Compute partial aggregates per `ds`, counting each order in the first load containing it."""
    line_totals_df = lines_df.groupBy(*_GRAIN, "ds").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )
    order_counts_df = (
        lines_df.groupBy(*_GRAIN, "invoice_id")
        .agg(F.min("ds").alias("ds"))
        .groupBy(*_GRAIN, "ds")
        .agg(count("invoice_id").alias("order_count"))
    )
    return line_totals_df.unionByName(order_counts_df, allowMissingColumns=True)


def _sum_load_totals(load_totals_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("line_count", "order_count", "units")
    )
    return load_totals_df.groupBy(*_GRAIN).agg(
        *sum_exprs, money_sum("revenue").alias("revenue")
    )


class MonthlyProductTotals:
    """Gold table of line counts, order counts, units and revenue, partitioned by month.

    Partitions are recomputed from silver rather than incremented, so applying a run date is
    idempotent. Only the months affected by a load are overwritten.
    """

    def __init__(self, lake: Lakehouse):
        self._silver = lake.silver
        self._totals = lake.gold(
            "monthly_product_totals",
            "product_id string, line_count bigint, order_count bigint, units bigint, "
            "revenue double, sale_month date",
            partition_by=["sale_month"],
        )
        self._loaded_months = lake.gold(
            "monthly_product_loads", "ds date, sale_month date"
        )

    def read(self) -> DataFrame:
        """Return the stored totals."""
        return self._totals.read().select(*_GRAIN, *_MEASURES)

    def create_if_absent(self) -> None:
        """Build all months from the current silver data, unless a complete table exists."""
        if not files.is_complete(self._totals.spark, self._totals.path):
            self._totals.replace(
                sales.line_totals(_with_grain(self._silver.lines()), _GRAIN)
            )

    def apply(self, run_dates: Sequence[date]) -> None:
        """Apply the silver loads for `run_dates`, updating the table once per date, oldest first.

        Lines in the affected months are aggregated once, regardless of how many dates are pending.
        Each update then only sums a few partial aggregates per product.
        """
        months_by_date = self._touched_months(run_dates)
        if not months_by_date:
            return
        affected_months = set().union(*months_by_date.values())
        pending_ds = when(is_in_dates(col("ds"), run_dates), col("ds"))
        lines_df = (
            _with_grain(self._silver.lines_with_run_date())
            .filter(
                col("invoice_date")
                >= date_literal(min(affected_months)).cast("timestamp_ntz")
            )
            .filter(is_in_dates(col("sale_month"), affected_months))
            .withColumn("ds", pending_ds.otherwise(date_literal(date.min)))
        )
        load_totals_df = materialize(_totals_per_load(lines_df))
        for run_date in sorted(months_by_date):
            as_of_df = load_totals_df.filter(col("ds") <= date_literal(run_date))
            month_filter = is_in_dates(col("sale_month"), months_by_date[run_date])
            self._totals.replace_partitions(
                _sum_load_totals(as_of_df.filter(month_filter)),
                months_by_date[run_date],
            )

    def _touched_months(self, run_dates: Sequence[date]) -> dict[date, set[date]]:
        """Record and return the months each run date affects, including by its previous loads."""
        loads_df = _with_grain(
            self._silver.daily.read().filter(is_in_dates(col("ds"), run_dates))
        )
        self._loaded_months.append(loads_df.select("ds", "sale_month").distinct())
        load_history_df = self._loaded_months.read().filter(
            is_in_dates(col("ds"), run_dates)
        )
        months_by_date = defaultdict(set)
        for run_date, month in load_history_df.collect():
            months_by_date[run_date].add(month)
        return months_by_date
