"""Queries that run the streaming jobs until an archived topic is fully processed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import conform, reconcile, sales
from tillworks.operators.events import decode_orders
from tillworks.plans.gold import reconcile_live_totals
from tillworks.plans.training import train_churn_model
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import order_events, order_stream, silver_lake
from tillworks.sources.extracts import read_extract, stream_extract
from tillworks.sources.frames import materialize
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.topics import FileTopic
from tillworks.streaming import jobs, live_tables
from tillworks.streaming.runner import CATCH_UP, await_queries

_MIN_REPLAY_BATCHES = 3
_ONE_ID = "regexp_replace(customer_id, '^([0-9]+)[.]0$', '\\1')"
_LINE_TOTALS = f"count(*) AS line_count, sum(quantity)::BIGINT AS units, {sql.REVENUE_SQL} AS revenue"


def _replay_orders(lake: Lakehouse, data_dir: str) -> Iterator[DataFrame]:
    """Replay the archive in batches, yielding the order stream after each batch is published."""
    topic = FileTopic(lake.spark, f"{lake.root}/topic")
    for _ in topic.replay(
        read_extract(lake.spark, data_dir, "live_orders"), _MIN_REPLAY_BATCHES
    ):
        yield decode_orders(topic.stream(bounded=False))


def order_stream_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order message into a typed invoice line, with null for unparseable values."""
    lake = Lakehouse.scratch(spark)
    await_queries(
        jobs.start_order_decoding(lake, order_stream(spark, data_dir), CATCH_UP)
    )
    return jobs.decoded_orders_table(lake).read()


ORDER_STREAM_PARSE_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE}
SELECT message_id, {sql.LINE_COLUMNS}, quantity * price AS revenue FROM order_events
"""


def live_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-row gold table of all-time orders (approximate), revenue and items."""
    lake = Lakehouse.scratch(spark)
    await_queries(
        jobs.start_order_metrics(lake, order_stream(spark, data_dir), CATCH_UP)
    )
    return jobs.order_metrics_table(lake).read()


# Computes the exact order count that the Spark query approximates.
EXACT_ORDER_METRICS_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE}
SELECT count(DISTINCT invoice_id) AS total_orders, {sql.REVENUE_SQL} AS total_revenue,
       sum(quantity)::BIGINT AS total_items_sold
FROM order_events
"""


def live_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live orders (approximate), revenue and items by sale date for the dashboard."""
    orders = order_stream(spark, data_dir)
    return live_tables.DAILY_METRICS.catch_up(Lakehouse.scratch(spark), orders).drop(
        "streamed"
    )


# Computes the exact order counts that the Spark query approximates.
EXACT_DAILY_METRICS_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE}
SELECT invoice_date::DATE AS sale_date, count(DISTINCT invoice_id) AS live_order_count,
       {sql.REVENUE_SQL} AS live_revenue_today, sum(quantity)::BIGINT AS live_items
FROM order_events
WHERE invoice_date IS NOT NULL
GROUP BY sale_date
"""


def live_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in order and compute order volume in ten-minute event-time windows."""
    lake = Lakehouse.scratch(spark)
    for orders in _replay_orders(lake, data_dir):
        live_tables.ORDER_VOLUME.catch_up(lake, orders)
    return live_tables.ORDER_VOLUME.table(lake).read()


# Late events may or may not be dropped, so each window has a lower and an upper bound.
ORDER_VOLUME_BOUNDS_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE},
arrivals AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, invoice_date) AS window_start,
           greatest(quantity * price, 0) AS gross,
           max(invoice_date) OVER (ORDER BY arrived_at, message_id)
               <= invoice_date + INTERVAL 10 MINUTE AS in_time
    FROM order_events
    WHERE invoice_date IS NOT NULL
)
SELECT window_start, count(*) FILTER (in_time) AS least_lines, count(*) AS most_lines,
       coalesce(sum(gross) FILTER (in_time), 0) AS least_revenue, sum(gross) AS most_revenue
FROM arrivals
GROUP BY window_start
"""


def live_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed lines into per-invoice totals."""
    orders = order_stream(spark, data_dir)
    return live_tables.INVOICE_TOTALS.catch_up(Lakehouse.scratch(spark), orders)


LIVE_INVOICE_TOTALS_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE}
SELECT invoice_id, {_LINE_TOTALS}, min(invoice_date) AS ordered_at,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM order_events
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
"""


def live_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live line counts, units and revenue by sale hour and catalog category."""
    orders = order_stream(spark, data_dir)
    catalog = read_extract(spark, data_dir, "product_catalog")
    return live_tables.CATEGORY_REVENUE.catch_up(
        Lakehouse.scratch(spark), orders, catalog
    )


LIVE_CATEGORY_REVENUE_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE}
SELECT date_trunc('hour', invoice_date) AS sale_hour, coalesce(category, 'unknown') AS category,
       {_LINE_TOTALS}
FROM order_events LEFT JOIN product_catalog USING (product_id)
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
"""


def stream_lag_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each hour whether order events arrived within two minutes of the sale."""
    orders = order_stream(spark, data_dir)
    return live_tables.ARRIVAL_LAG.catch_up(Lakehouse.scratch(spark), orders)


STREAM_LAG_SLA_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE},
lags AS (
    SELECT arrived_at, date_diff('microsecond', invoice_date, arrived_at) / 1e6 AS seconds
    FROM order_events
)
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS messages,
       count(*) - count(seconds) AS undated, count(*) FILTER (seconds >= 120) AS breaches,
       avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds, breaches = 0 AS sla_met
FROM lags
GROUP BY arrival_hour
"""


_DASHBOARD_DAYS = """
SELECT report_date, revenue, items, coalesce(line_count, 0) AS line_count,
       coalesce(categories, 0) AS categories, coalesce(order_count, 0) AS order_count,
       largest_order, coalesce(lag_breaches, 0) AS lag_breaches
FROM (
    SELECT sale_date AS report_date, live_revenue_today AS revenue, live_items AS items
    FROM live_daily_metrics
) FULL JOIN (
    SELECT sale_hour::DATE AS report_date, sum(line_count)::BIGINT AS line_count,
           count(DISTINCT category) AS categories
    FROM live_category_revenue GROUP BY report_date
) USING (report_date) FULL JOIN (
    SELECT ordered_at::DATE AS report_date, count(*) AS order_count, max(revenue) AS largest_order
    FROM live_invoice_totals WHERE ordered_at IS NOT NULL GROUP BY report_date
) USING (report_date) FULL JOIN (
    SELECT arrival_hour::DATE AS report_date, sum(breaches)::BIGINT AS lag_breaches
    FROM stream_lag GROUP BY report_date
) USING (report_date)
"""


def live_operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query daily operations dashboard metrics from SQL views over the four live gold tables.

    The views are created after the first batch and reflect later batches automatically.
    """
    lake = Lakehouse.scratch(spark)
    catalog = read_extract(spark, data_dir, "product_catalog")
    for batch_index, orders in enumerate(_replay_orders(lake, data_dir)):
        await_queries(*jobs.start_dashboard(lake, orders, catalog, CATCH_UP))
        if batch_index == 0:
            for live_table in live_tables.DASHBOARD_TABLES:
                live_table.table(lake).create_view(live_table.name)
    return spark.sql(_DASHBOARD_DAYS)


LIVE_OPERATIONS_DASHBOARD_SQL = f"""
WITH figures AS (
    SELECT sale_date AS day, live_revenue_today, live_items FROM ({EXACT_DAILY_METRICS_SQL})
    UNION ALL BY NAME
    SELECT sale_hour::DATE AS day, line_count, category FROM ({LIVE_CATEGORY_REVENUE_SQL})
    UNION ALL BY NAME
    SELECT ordered_at::DATE AS day, invoice_id, revenue FROM ({LIVE_INVOICE_TOTALS_SQL})
    UNION ALL BY NAME
    SELECT arrival_hour::DATE AS day, breaches FROM ({STREAM_LAG_SLA_SQL})
)
SELECT day AS report_date, max(live_revenue_today) AS revenue, max(live_items) AS items,
       coalesce(sum(line_count), 0)::BIGINT AS line_count, count(DISTINCT category) AS categories,
       count(invoice_id) AS order_count, max(figures.revenue) AS largest_order,
       coalesce(sum(breaches), 0)::BIGINT AS lag_breaches
FROM figures
WHERE day IS NOT NULL
GROUP BY day
"""


def live_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed invoice lines."""
    lake = Lakehouse.scratch(spark)
    await_queries(jobs.start_order_dedup(lake, order_stream(spark, data_dir), CATCH_UP))
    return jobs.unique_orders_table(lake).read().drop("seen_on")


LIVE_ORDER_DEDUP_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE}
SELECT DISTINCT {sql.LINE_COLUMNS}, quantity * price AS revenue
FROM order_events
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL
"""


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed lines to silver and return batch and streaming rows as one table."""
    lake = silver_lake(spark, data_dir)
    await_queries(jobs.start_silver_feed(lake, order_stream(spark, data_dir), CATCH_UP))
    return lake.silver.lines_with_stream().drop("ingested_at")


STREAM_TO_SILVER_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE},
lines AS (
    SELECT {sql.LINE_COLUMNS}, quantity * price AS revenue, 'batch' AS origin
    FROM retail_transactions
    UNION ALL
    SELECT {sql.LINE_COLUMNS}, quantity * price, 'stream'
    FROM order_events
    WHERE invoice_id IS NOT NULL
)
SELECT * REPLACE ({_ONE_ID} AS customer_id) FROM lines
"""


def live_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's churn features from silver history and streamed orders."""
    lake = silver_lake(spark, data_dir)
    live_tables.CUSTOMER_FEATURES.catch_up(lake, order_stream(spark, data_dir))
    return jobs.current_customer_features(lake)


LIVE_CUSTOMER_RFM_SQL = f"""
WITH purchases AS (
    SELECT * FROM ({STREAM_TO_SILVER_SQL})
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT customer_id, max(invoice_date) AS last_purchase,
       ((SELECT max(invoice_date) FROM purchases)::DATE - max(invoice_date)::DATE)::INTEGER
           AS recency_days,
       count(DISTINCT invoice_id) AS frequency, {sql.REVENUE_SQL} AS monetary
FROM purchases
GROUP BY customer_id
"""


def live_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the saved model and return hourly serving metrics."""
    lake = silver_lake(spark, data_dir)
    train_churn_model(lake)
    requests = stream_extract(spark, data_dir, "predict_requests")
    await_queries(jobs.start_prediction_serving(lake, requests, CATCH_UP))
    await_queries(jobs.start_serving_metrics(lake, CATCH_UP))
    return live_tables.SERVING_METRICS.table(lake).read()


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily streaming totals with batch, then overwrite them with the batch totals."""
    lake = Lakehouse.scratch(spark)
    live_tables.DAILY_METRICS.catch_up(lake, order_stream(spark, data_dir))
    batch_lines = conform.parse_raw_lines(read_extract(spark, data_dir, "landing_rows"))
    return reconcile_live_totals(lake, materialize(sales.daily_totals(batch_lines)))


# Computes the exact live order counts that the Spark query approximates.
EXACT_RECONCILIATION_SQL = f"""
WITH {sql.LANDED_LINES_CTE},
live AS (
    SELECT sale_date, live_order_count, coalesce(live_revenue_today, 0) AS live_revenue
    FROM ({EXACT_DAILY_METRICS_SQL})
),
batch AS (
    SELECT invoice_date::DATE AS sale_date, count(DISTINCT invoice_id) AS batch_order_count,
           coalesce({sql.REVENUE_SQL}, 0) AS batch_revenue
    FROM landed_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY sale_date
)
SELECT sale_date,
       CASE WHEN live_revenue IS NULL THEN 'batch_only' WHEN batch_revenue IS NULL THEN 'live_only'
            WHEN abs(round(live_revenue - batch_revenue, 4)) < 0.005 THEN 'match'
            ELSE 'drift' END AS status,
       batch_order_count, live_order_count, batch_revenue, live_revenue,
       round(live_revenue - batch_revenue, 4) AS revenue_gap,
       coalesce(batch_revenue, live_revenue) AS corrected_revenue
FROM batch FULL JOIN live USING (sale_date)
"""


def stream_batch_invoice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with missing, duplicated or changed lines between stream and batch."""
    batch_lines = conform.parse_raw_lines(read_extract(spark, data_dir, "landing_rows"))
    return reconcile.find_invoice_mismatches(order_events(spark, data_dir), batch_lines)


_INVOICE_TOTALS = (
    "invoice_id, count(*) AS lines, round(sum(quantity * price), 4) AS revenue"
)

STREAM_BATCH_INVOICE_GAPS_SQL = f"""
WITH {sql.LANDED_LINES_CTE}, {sql.ORDER_EVENTS_CTE},
batch AS (SELECT {_INVOICE_TOTALS} FROM landed_lines GROUP BY invoice_id),
live AS (
    SELECT {_INVOICE_TOTALS} FROM order_events WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
invoices AS (
    SELECT invoice_id,
           coalesce(batch.lines, 0) AS batch_lines, coalesce(live.lines, 0) AS live_lines,
           coalesce(batch.revenue, 0) AS batch_revenue, coalesce(live.revenue, 0) AS live_revenue
    FROM batch FULL JOIN live USING (invoice_id)
)
SELECT invoice_id,
       CASE WHEN live_lines = 0 THEN 'batch_only' WHEN batch_lines = 0 THEN 'live_only'
            WHEN batch_lines <> live_lines THEN 'lines_differ' ELSE 'revenue_differs' END AS status,
       * EXCLUDE (invoice_id)
FROM invoices
WHERE batch_lines <> live_lines OR batch_revenue <> live_revenue
"""
