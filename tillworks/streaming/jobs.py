"""Streaming jobs that overwrite or append to their table, or need inputs beyond the order topic.

`orders` is always a stream of decoded order events.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.text import canonical_customer_id
from tillworks.functions.times import from_instant, timestamp_literal
from tillworks.ml.model import ChurnModel
from tillworks.ml.serving import RESPONSE_SCHEMA, score_requests
from tillworks.operators.events import decode_orders
from tillworks.operators.features import recency_at
from tillworks.schemas import LINE_COLUMNS, TYPED_LINE_SCHEMA
from tillworks.sources import files
from tillworks.sources.frames import create_local_dataframe
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import Table
from tillworks.sources.topics import Topic, stream_parquet
from tillworks.streaming import aggregates, runner
from tillworks.streaming.live_tables import (
    CATEGORY_REVENUE,
    CUSTOMER_FEATURES,
    DASHBOARD_TABLES,
    ORDER_VOLUME,
    SERVING_METRICS,
)
from tillworks.streaming.runner import REFRESH_INTERVAL

_UNBOUNDED_LATENESS = datetime.max - datetime.min


def order_metrics_table(lake: Lakehouse) -> Table:
    """Return the single-row table of all-time totals."""
    schema = "total_orders bigint, total_revenue double, total_items_sold bigint"
    return lake.gold("live_order_metrics", schema)


def decoded_orders_table(lake: Lakehouse) -> Table:
    """Return the table of all decoded messages from the order topic."""
    schema = f"message_id bigint, {TYPED_LINE_SCHEMA}, revenue double"
    return lake.beside_silver("decoded_orders", schema)


def unique_orders_table(lake: Lakehouse) -> Table:
    """Return the table of deduplicated streamed lines, partitioned by first-seen date."""
    schema = f"{TYPED_LINE_SCHEMA}, revenue double, seen_on date"
    return lake.beside_silver("unique_orders", schema, partition_by=["seen_on"])


def responses_table(lake: Lakehouse) -> Table:
    """Return the table holding one response per prediction request."""
    return lake.gold("prediction_responses", RESPONSE_SCHEMA)


def _start_append_query(
    lake: Lakehouse,
    job_name: str,
    df: DataFrame,
    table: Table,
    interval: str | None,
    settings: Mapping[str, str] = runner.ROCKSDB_STATE_SETTINGS,
) -> StreamingQuery:
    """Append via Spark's file sink, whose commit log ensures readers see each row exactly once."""
    writer = df.writeStream.format(table.file_format).option("path", table.path)
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    return runner.start(lake, job_name, writer, interval, settings)


def start_order_metrics(
    lake: Lakehouse, orders: DataFrame, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Overwrite the all-time totals with the complete result after every micro-batch."""
    table = order_metrics_table(lake)

    def write_batch(totals_df: DataFrame, _batch_id: int) -> None:
        # An overwrite clears the directory first. Collecting the single row beforehand keeps the
        # previous totals readable while the micro-batch runs, and if it fails.
        table.replace(
            create_local_dataframe(lake.spark, totals_df.collect(), table.schema)
        )

    writer = aggregates.all_time_totals(orders).writeStream.outputMode("complete")
    return runner.start(
        lake, "live_order_metrics", writer.foreachBatch(write_batch), interval
    )


def start_order_decoding(
    lake: Lakehouse, orders: DataFrame, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Append every message as a typed row, with null fields for malformed messages."""
    df = orders.select("message_id", *LINE_COLUMNS, "revenue")
    return _start_append_query(
        lake, "decoded_orders", df, decoded_orders_table(lake), interval
    )


def start_silver_feed(
    lake: Lakehouse, orders: DataFrame, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Append every message with an invoice ID to silver, adding its micro-batch timestamp."""
    lines = (
        orders.filter(col("invoice_id").isNotNull())
        .withColumn("customer_id", canonical_customer_id(col("customer_id")))
        .select(
            *LINE_COLUMNS,
            from_instant(current_timestamp()).alias("ingested_at"),
            "revenue",
        )
    )
    return _start_append_query(
        lake, "silver_feed", lines, lake.silver.streamed, interval
    )


def start_order_dedup(
    lake: Lakehouse, orders: DataFrame, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Append the first occurrence of each line and drop duplicates, however late they arrive."""
    job_name = "unique_orders"
    lines = aggregates.deduplicate_lines(orders)
    settings = runner.ROCKSDB_STATE_SETTINGS | runner.get_state_partition_settings(
        lake, job_name
    )
    return _start_append_query(
        lake, job_name, lines, unique_orders_table(lake), interval, settings
    )


def start_order_volume(
    lake: Lakehouse, topic: Topic, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain the windowed order volume, dropping only messages that actually arrived late.

    Rate-limited backlog batches are not in arrival order, so one could advance the watermark
    past messages that arrived on time. The backlog is therefore processed without advancing the
    watermark. After that, each batch reads everything that has arrived since the previous one.
    """
    ORDER_VOLUME.catch_up(lake, decode_orders(topic.stream()), _UNBOUNDED_LATENESS)
    return ORDER_VOLUME.start(
        lake, decode_orders(topic.stream(bounded=False)), interval=interval
    )


def start_dashboard(
    lake: Lakehouse,
    orders: DataFrame,
    catalog: DataFrame,
    interval: str | None = REFRESH_INTERVAL,
) -> list[StreamingQuery]:
    """Maintain the four operations dashboard tables, each with its own checkpoint."""
    table_inputs = dict.fromkeys(DASHBOARD_TABLES, [orders]) | {
        CATEGORY_REVENUE: [orders, catalog]
    }
    return [
        table.start(lake, *inputs, interval=interval)
        for table, inputs in table_inputs.items()
    ]


def current_customer_features(lake: Lakehouse) -> DataFrame:
    """Return the stored features with `recency_days` as of the latest purchase by any customer.

    Recency is computed on read because it changes for all customers when a new day's sale arrives.
    """
    features_df = CUSTOMER_FEATURES.table(lake).read()
    latest_purchase = timestamp_literal(
        features_df.agg(F.max("last_purchase")).first()[0]
    )
    recency = recency_at(latest_purchase)
    return features_df.select(
        "customer_id", "last_purchase", recency, "frequency", "monetary"
    )


def start_prediction_serving(
    lake: Lakehouse, requests: DataFrame, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Score each prediction request once, using the model loaded at job startup."""
    responses = score_requests(
        ChurnModel.load(lake.spark, lake.churn_model_path), requests
    )
    table = responses_table(lake)
    return _start_append_query(lake, "prediction_responses", responses, table, interval)


def start_serving_metrics(
    lake: Lakehouse, interval: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain hourly metrics over the stored responses. Call after `start_prediction_serving`."""
    path = responses_table(lake).path
    files.require(lake.spark, path, "response table")
    responses = stream_parquet(lake.spark, path, RESPONSE_SCHEMA)
    return SERVING_METRICS.start(lake, responses, interval=interval)
