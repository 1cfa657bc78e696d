"""Gold tables updated incrementally by streaming aggregations."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.errors import JobError
from tillworks.functions.measures import money_sum
from tillworks.operators.reconcile import apply_batch_overrides
from tillworks.operators.skew import lookup
from tillworks.sources import files
from tillworks.sources.frames import materialized
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import Table
from tillworks.sources.upserts import MergeOnReadTable, KeyedTable
from tillworks.streaming import aggregates, runner


@dataclass(frozen=True)
class LiveTable:
    """A time-keyed gold table and its aggregation. Each micro-batch rewrites a few days of data."""

    name: str
    aggregate: Callable[..., DataFrame]
    keys: tuple[str, ...]
    schema: str

    _settings: ClassVar[Mapping[str, str]] = runner.SMALL_STATE_SETTINGS

    def table(self, lake: Lakehouse) -> KeyedTable:
        """Return the target table in the given lakehouse."""
        return lake.merged_gold(self.name, self.schema, self.keys)

    def start(
        self,
        lake: Lakehouse,
        *inputs: object,
        interval: str | None = runner.REFRESH_INTERVAL,
    ) -> StreamingQuery:
        """Start or resume the job that upserts the changed rows after every micro-batch."""
        if not files.exists(lake.spark, lake.checkpoint_path(self.name)):
            self._begin(lake)
        writer = self.aggregate(*inputs).writeStream.outputMode("update")
        writer = writer.foreachBatch(partial(self._store, lake))
        return runner.start(lake, self.name, writer, interval, self._settings)

    def catch_up(self, lake: Lakehouse, *inputs: object) -> DataFrame:
        """Process all available messages, stop the query, and return the updated table."""
        runner.await_queries(self.start(lake, *inputs, interval=runner.CATCH_UP))
        return self.table(lake).read()

    def _begin(self, lake: Lakehouse) -> None:
        """Initialization hook, called before the job starts if it has no checkpoint."""

    def _store(self, lake: Lakehouse, updates_df: DataFrame, batch_id: int) -> None:
        self.table(lake).upsert(updates_df)


class HighCardinalityLiveTable(LiveTable):
    """A live table with a high-cardinality key, e.g. invoice ID. Writes are append-only."""

    _settings = runner.ROCKSDB_STATE_SETTINGS

    def table(self, lake: Lakehouse) -> MergeOnReadTable:
        return lake.appended_gold(self.name, self.schema, self.keys)

    def _begin(self, lake: Lakehouse) -> None:
        # Batch IDs would restart at 0, so existing rows would take precedence over new ones.
        if not self.table(lake).stored.read().filter(col("batch") >= 0).isEmpty():
            raise JobError(
                f"{self.name} has rows but no checkpoint; move it aside to start anew"
            )

    def _store(self, lake: Lakehouse, updates_df: DataFrame, batch_id: int) -> None:
        self.table(lake).upsert(updates_df, batch_id)


class DailyMetrics(LiveTable):
    """Streaming daily totals, permanently overridden by a day's batch totals once available."""

    def batch_figures(self, lake: Lakehouse) -> MergeOnReadTable:
        """Return the table of authoritative batch totals written during reconciliation."""
        totals_ddl = (
            "total_orders bigint, total_revenue double, total_items_sold bigint"
        )
        return lake.appended_gold(
            "batch_daily_metrics", f"sale_date date, {totals_ddl}", self.keys
        )

    def _store(self, lake: Lakehouse, updates_df: DataFrame, batch_id: int) -> None:
        self.table(lake).upsert(
            apply_batch_overrides(updates_df, self.batch_figures(lake).read(), "left")
        )


class CustomerFeatures(HighCardinalityLiveTable):
    """Per-customer features that combine silver history with streamed purchases.

    The first run snapshots silver into per-customer totals, which seed the table, and a sorted
    invoice index. The streaming state holds only data streamed after that snapshot.
    """

    _HISTORY = -1

    def _invoice_index(self, lake: Lakehouse) -> Table:
        return lake.beside_silver(
            "customer_invoices", "customer_id string, invoice_id string"
        )

    def _begin(self, lake: Lakehouse) -> None:
        super()._begin(lake)
        last_purchase = F.max("last_purchase").alias("last_purchase")
        invoices_df = self._invoice_index(lake).replace(
            aggregates.select_purchases(lake.silver.lines())
            .groupBy("customer_id", "invoice_id")
            .agg(last_purchase, F.sum("monetary").alias("monetary"))
            .orderBy("invoice_id")
        )
        totals_df = invoices_df.groupBy("customer_id").agg(
            last_purchase,
            count("*").alias("frequency"),
            money_sum("monetary").alias("monetary"),
        )
        self.table(lake).restart(totals_df, self._HISTORY)

    def _unknown_to_history(self, lake: Lakehouse, invoices_df: DataFrame) -> DataFrame:
        """Return invoices not in the history index, which is sorted to allow file skipping."""
        min_id, max_id = invoices_df.agg(
            F.min("invoice_id"), F.max("invoice_id")
        ).first()
        in_range = col("invoice_id").between(lit(min_id), lit(max_id))
        index_df = (
            self._invoice_index(lake)
            .read()
            .filter(in_range)
            .select(*invoices_df.columns)
        )
        matched_df = lookup(index_df, invoices_df, invoices_df.columns, "left_semi")
        return invoices_df.join(matched_df, invoices_df.columns, "left_anti")

    def _store(self, lake: Lakehouse, updates_df: DataFrame, batch_id: int) -> None:
        table = self.table(lake)
        with materialized(updates_df) as batch_df:
            is_total = col("invoice_id").isNull()
            streamed_df = batch_df.filter(is_total).select(
                "customer_id", "last_purchase", "monetary"
            )
            invoices_df = batch_df.filter(~is_total).select("customer_id", "invoice_id")
            # Exclude this micro-batch's own rows so that replays are idempotent.
            prior_df = table.stored.read().filter(col("batch") < batch_id)
            # Streamed spend is already cumulative, so add only the historical spend to it.
            historical_spend = when(col("batch") == self._HISTORY, col("monetary"))
            baseline_df = (
                lookup(
                    prior_df, streamed_df.select("customer_id"), self.keys, "left_semi"
                )
                .groupBy("customer_id")
                .agg(
                    F.max("last_purchase"), F.max("frequency"), F.max(historical_spend)
                )
                .toDF(*table.columns)
            )
            new_df = self._unknown_to_history(lake, invoices_df).withColumn(
                "frequency", lit(1)
            )
            totals_df = (
                baseline_df.unionByName(streamed_df, allowMissingColumns=True)
                .unionByName(new_df, allowMissingColumns=True)
                .groupBy("customer_id")
                .agg(F.max("last_purchase"), F.sum("frequency"), money_sum("monetary"))
            )
            table.upsert(totals_df.toDF(*table.columns), batch_id)


_LINE_TOTALS_SCHEMA = "line_count bigint, units bigint, revenue double"

DAILY_METRICS = DailyMetrics(
    "live_daily_metrics",
    aggregates.daily_totals,
    keys=("sale_date",),
    schema="sale_date date, live_order_count bigint, live_revenue_today double, "
    "live_items bigint, streamed struct<live_order_count: bigint, live_revenue_today: double>",
)
ORDER_VOLUME = LiveTable(
    "live_order_volume",
    aggregates.windowed_volume,
    keys=("window_start",),
    schema="window_start timestamp_ntz, line_count bigint, gross_revenue double",
)
INVOICE_TOTALS = HighCardinalityLiveTable(
    "live_invoice_totals",
    aggregates.invoice_totals,
    keys=("invoice_id",),
    schema=f"invoice_id string, {_LINE_TOTALS_SCHEMA}, ordered_at timestamp_ntz, "
    "first_arrival timestamp_ntz, last_arrival timestamp_ntz",
)
CATEGORY_REVENUE = LiveTable(
    "live_category_revenue",
    aggregates.category_totals,
    keys=("sale_hour", "category"),
    schema=f"sale_hour timestamp_ntz, category string, {_LINE_TOTALS_SCHEMA}",
)
ARRIVAL_LAG = LiveTable(
    "stream_lag",
    aggregates.arrival_lag,
    keys=("arrival_hour",),
    schema="arrival_hour timestamp_ntz, messages bigint, undated bigint, breaches bigint, "
    "mean_lag_seconds double, max_lag_seconds double, sla_met boolean",
)
CUSTOMER_FEATURES = CustomerFeatures(
    "live_customer_features",
    aggregates.streamed_purchases,
    keys=("customer_id",),
    schema="customer_id string, last_purchase timestamp_ntz, frequency bigint, monetary double",
)
SERVING_METRICS = LiveTable(
    "serving_figures",
    aggregates.serving_figures,
    keys=("received_hour",),
    schema="received_hour timestamp_ntz, requests bigint, rejected bigint, "
    "predicted_churners bigint, mean_probability double",
)

DASHBOARD_TABLES = (DAILY_METRICS, CATEGORY_REVENUE, INVOICE_TOTALS, ARRIVAL_LAG)
ALL_TABLES = (*DASHBOARD_TABLES, ORDER_VOLUME, CUSTOMER_FEATURES, SERVING_METRICS)
