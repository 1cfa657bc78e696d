"""Table monitoring: data quality rules, key uniqueness, SQL model tests and SLAs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tillworks.operators import quality, timeliness
from tillworks.plans.sql_models import CUSTOMER_ID_MODELS, build_models, check_models
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import order_events, silver_lines
from tillworks.reporting import log
from tillworks.sources.extracts import read_extract
from tillworks.sources.frames import materialize
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import collect_distinct_values

CANDIDATE_KEYS = (
    ("crm_customers", "customer_id"),
    ("crm_customers", "email"),
    ("customer_updates", "update_id"),
    ("crm_scores", "customer_id"),
    ("score_batches", "customer_id"),
)
SERVICE_LEVELS = (
    ("retail_transactions", "invoice_date", timeliness.DAILY_DEADLINE),
    ("crm_scores", "scored_at", timeliness.DAILY_DEADLINE),
    ("live_orders", "arrived_at", timeliness.STREAM_LAG_TARGET),
)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily silver load against the quality rules required for gold."""
    loads = silver_lines(spark, data_dir).withColumn(
        "load_date", to_date("ingested_at")
    )
    report = quality.quality_report(loads, quality.silver_rules(), by=["load_date"])
    return report.drop("all_passed")


SILVER_QUALITY_REPORT_SQL = """
WITH loads AS (SELECT *, ingested_at::DATE AS load_date FROM retail_transactions),
checks AS (
    SELECT load_date, 'product_present' AS rule, 1000 AS per_mille, product_id IS NOT NULL AS fine
    FROM loads
    UNION ALL SELECT load_date, 'quantity_present', 1000, quantity IS NOT NULL FROM loads
    UNION ALL SELECT load_date, 'date_present', 1000, invoice_date IS NOT NULL FROM loads
    UNION ALL SELECT load_date, 'price_not_negative', 999, price >= 0 FROM loads
    UNION ALL SELECT load_date, 'customer_present', 700, customer_id IS NOT NULL FROM loads
)
SELECT load_date, rule, count(fine) AS evaluated, count(*) FILTER (NOT fine) AS unexpected,
       count(*) FILTER (fine) * 1000 >= count(fine) * per_mille AS success
FROM checks
GROUP BY load_date, rule, per_mille
"""


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in the candidate key columns and log pass or fail per column."""
    key_columns = {
        f"{table}.{column}": read_extract(spark, data_dir, table).select(column)
        for table, column in CANDIDATE_KEYS
    }
    duplicates = materialize(quality.find_duplicate_values(key_columns))
    failed_columns = collect_distinct_values(duplicates, "checked_column")
    for name in key_columns:
        log.info(
            "Uniqueness of %s: %s",
            name,
            "failed" if name in failed_columns else "passed",
        )
    return duplicates


UNIQUE_KEY_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{table}.{column}' AS checked_column, {column}::VARCHAR AS key_value,
           count(*) AS occurrences
    FROM {table} GROUP BY {column} HAVING count({column}) > 1
    """ for table, column in CANDIDATE_KEYS)


def sql_model_build(
    spark: SparkSession, data_dir: str, key_account: str = "100000"
) -> DataFrame:
    """Build a materialized SQL model and its dependent view twice, then return test results."""
    lake = Lakehouse.scratch(spark)
    tables = ("crm_customers", "customer_updates")
    sources = {table: read_extract(spark, data_dir, table) for table in tables}
    for _ in range(2):
        build_models(lake, CUSTOMER_ID_MODELS, sources, {"key_account": key_account})
    return check_models(lake, CUSTOMER_ID_MODELS)


SQL_MODEL_BUILD_SQL = """
WITH customer_ids AS (
    SELECT customer_id AS id FROM crm_customers WHERE customer_id IS NOT NULL
    UNION ALL SELECT customer_id FROM customer_updates WHERE customer_id IS NOT NULL
),
key_account AS (SELECT id FROM customer_ids WHERE id = '100000')
""" + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{test}' AS test, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT id FROM {model} {failure_clause})) AS failures,
           NOT EXISTS (SELECT id FROM {model} {failure_clause}) AS passed
    FROM {model}
    """
    for model in ("customer_ids", "key_account")
    for test, failure_clause in (
        ("not_null", "WHERE id IS NULL"),
        ("unique", "GROUP BY id HAVING count(id) > 1"),
    )
)


def freshness_report(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 12, 6, 12)
) -> DataFrame:
    """Report the freshness of silver, CRM scores and the order topic relative to `as_of`."""
    slas = [
        timeliness.FreshnessSla(
            table, read_extract(spark, data_dir, table), column, max_lag
        )
        for table, column, max_lag in SERVICE_LEVELS
    ]
    return timeliness.table_freshness(slas, as_of)


FRESHNESS_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name,
           max({column}) FILTER ({column} <= TIMESTAMP '2025-12-06 12:00:00') AS newest,
           date_diff('microsecond', newest, TIMESTAMP '2025-12-06 12:00:00') / 1e6 AS lag_seconds,
           {max_lag}::BIGINT AS limit_seconds,
           coalesce(lag_seconds < {max_lag}, false) AS fresh,
           count(*) FILTER ({column} > TIMESTAMP '2025-12-06 12:00:00') AS later_rows
    FROM {table}
    """
    for table, column, max_lag in (
        ("retail_transactions", "invoice_date", 108000),
        ("crm_scores", "scored_at", 108000),
        ("live_orders", "arrived_at", 120),
    )
)


def batch_freshness_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sale date's lines were loaded into silver by 6 am the next day."""
    return timeliness.check_load_sla(silver_lines(spark, data_dir))


BATCH_FRESHNESS_SLA_SQL = f"""
WITH lines AS (
    SELECT invoice_date::DATE AS sale_date, min(ingested_at) AS loaded_at
    FROM retail_transactions
    WHERE invoice_date IS NOT NULL
    GROUP BY {sql.LINE_COLUMNS}
)
SELECT sale_date, count(*) AS line_count,
       count(*) FILTER (loaded_at > sale_date + INTERVAL 30 HOUR) AS late_lines,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       late_lines = 0 AS sla_met
FROM lines
GROUP BY sale_date
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events more than ten minutes behind the maximum event time seen before them."""
    return timeliness.find_late_events(order_events(spark, data_dir))


LATE_EVENT_AUDIT_SQL = f"""
WITH {sql.ORDER_EVENTS_CTE},
overtaken AS (
    SELECT message_id, invoice_id, invoice_date, arrived_at,
           max(invoice_date) OVER (
               ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM order_events
    WHERE invoice_date IS NOT NULL
)
SELECT *, date_diff('second', invoice_date, newest_before) AS behind_seconds
FROM overtaken
WHERE behind_seconds > 600
"""
