"""Ingestion queries that load daily landing files into bronze and silver."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import dedup
from tillworks.operators.events import with_event_fields
from tillworks.plans import gold, ingest
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import (
    bronze_lake,
    landing_zone,
    silver_lake,
    silver_lines,
)
from tillworks.schemas import LINE_COLUMNS, RAW_FIELDS
from tillworks.sources.extracts import read_extract
from tillworks.sources.files import create_scratch_path
from tillworks.sources.lakehouse import Lakehouse
from tillworks.sources.tables import collect_distinct_values
from tillworks.sources.topics import FileTopic


def landing_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file against the five quality rules and report whether it can load."""
    landing = landing_zone(spark, data_dir)
    return ingest.landing_quality_report(landing, landing.run_dates())


LANDING_QUALITY_GATE_SQL = f"""
WITH {sql.RAW_ROWS_CTE},
checks AS (
    SELECT ds, 'invoice_present' AS rule, 1000 AS per_mille, invoice IS NOT NULL AS fine
    FROM raw_rows
    UNION ALL SELECT ds, 'stockcode_present', 1000, stockcode IS NOT NULL FROM raw_rows
    UNION ALL SELECT ds, 'customer_present', 700, customer_id IS NOT NULL FROM raw_rows
    UNION ALL SELECT ds, 'quantity_whole', 1000, {sql.parse_integer_sql("quantity", "BIGINT")} IS NOT NULL
    FROM raw_rows
    UNION ALL SELECT ds, 'price_not_negative', 999,
        CASE WHEN price IS NOT NULL THEN coalesce({sql.parse_decimal_sql("price")} >= 0, false) END
    FROM raw_rows
),
outcomes AS (
    SELECT ds, rule, count(fine) AS evaluated, count(*) FILTER (NOT fine) AS unexpected,
           count(*) FILTER (fine) * 1000 >= count(fine) * per_mille AS success
    FROM checks
    GROUP BY ds, rule, per_mille
)
SELECT *, bool_and(success) OVER (PARTITION BY ds) AS file_passed FROM outcomes
"""


def bronze_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landing files unchanged, rerun the latest date and return the bronze rows."""
    lake = Lakehouse.scratch(spark)
    landing = landing_zone(spark, data_dir)
    run_dates = landing.run_dates()
    ingest.snapshot_to_bronze(lake, landing, run_dates)
    ingest.snapshot_to_bronze(lake, landing, run_dates[-1:])
    return lake.bronze.read().select("ds", *RAW_FIELDS)


BRONZE_SNAPSHOT_INGEST_SQL = f"WITH {sql.RAW_ROWS_CTE} SELECT * FROM raw_rows"


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed invoice lines from each run date's CSV snapshot into a new silver table."""
    lake = Lakehouse.scratch(spark)
    snapshots = landing_zone(spark, data_dir)
    ingest.load_silver(lake, snapshots.run_dates(), snapshots)
    return lake.silver.lines()


# Excludes ingested_at, which depends on when the job runs.
CONFORMED_LINES_SQL = f"""
WITH {sql.LANDED_LINES_CTE}
SELECT {sql.LINE_COLUMNS}, quantity * price AS revenue FROM landed_lines
"""


def load_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files that pass validation and report bronze and silver row counts per file."""
    lake = Lakehouse.scratch(spark)
    landing = landing_zone(spark, data_dir)
    ingest.load_valid_files(lake, landing, landing.run_dates())
    return ingest.audit_load_counts(lake, landing, landing.run_dates())


LOAD_LINEAGE_REPORT_SQL = f"""
SELECT ds, evaluated AS landed_rows, if(file_passed, evaluated, 0) AS bronze_rows,
       bronze_rows AS invoiced_rows, bronze_rows AS silver_rows,
       if(file_passed, 'complete', 'not_loaded') AS status
FROM ({LANDING_QUALITY_GATE_SQL})
WHERE rule = 'invoice_present'
"""


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing rows so the rest can load, and return them with reasons."""
    lake = Lakehouse.scratch(spark)
    raw_rows = read_extract(spark, data_dir, "landing_rows")
    ingest.quarantine_invalid_rows(
        lake, raw_rows, collect_distinct_values(raw_rows, "ds")
    )
    return ingest.quarantine_table(lake).read().select("ds", *RAW_FIELDS, "reasons")


LANDING_QUARANTINE_SQL = f"""
WITH {sql.RAW_ROWS_CTE}
SELECT *, concat_ws(',',
    CASE WHEN invoice IS NULL THEN 'no_invoice' END,
    CASE WHEN stockcode IS NULL THEN 'no_stockcode' END,
    CASE WHEN {sql.parse_integer_sql("quantity")} IS NULL THEN 'bad_quantity' END,
    CASE WHEN {sql.time("invoicedate")} IS NULL THEN 'bad_date' END,
    CASE WHEN price IS NOT NULL AND coalesce({sql.parse_decimal_sql("price")}, -1) < 0 THEN 'bad_price' END
) AS reasons
FROM raw_rows
WHERE reasons <> ''
"""


def bronze_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate, redelivered and backdated rows in each snapshot."""
    return dedup.audit_redeliveries(read_extract(spark, data_dir, "landing_rows"))


BRONZE_REDELIVERY_AUDIT_SQL = f"""
WITH {sql.RAW_ROWS_CTE},
copies AS (
    SELECT ds, {sql.time("invoicedate")} AS sold_at,
           ds > min(ds) OVER same AS redelivered, row_number() OVER same AS copy_no
    FROM raw_rows
    WINDOW same AS (
        PARTITION BY invoice, stockcode, description, quantity, invoicedate, price, customer_id,
                     country
        ORDER BY ds
    )
)
SELECT ds, count(*) AS row_count,
       count(*) FILTER (redelivered) AS redelivered_rows,
       count(*) FILTER (copy_no = 1) AS new_rows,
       count(*) FILTER (copy_no > 1 AND NOT redelivered) AS repeated_rows,
       count(*) FILTER (ds - sold_at::DATE > 1) AS backdated_rows,
       min(sold_at) AS oldest_sale
FROM copies
GROUP BY ds
"""


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deduplicated landing rows into existing silver and return the inserted lines."""
    lake = silver_lake(spark, data_dir)
    ingest.merge_into_silver(lake, read_extract(spark, data_dir, "landing_rows"))
    return lake.silver.daily.read().select(*LINE_COLUMNS, "revenue", "ds")


SILVER_INCREMENTAL_MERGE_SQL = f"""
WITH {sql.LANDED_LINES_CTE},
sightings AS (
    SELECT {sql.LINE_COLUMNS}, ds FROM landed_lines
    UNION ALL SELECT {sql.LINE_COLUMNS}, NULL FROM retail_transactions
)
SELECT {sql.LINE_COLUMNS}, quantity * price AS revenue, min(ds) AS ds
FROM sightings
GROUP BY {sql.LINE_COLUMNS}
HAVING count(ds) = count(*)
"""


def silver_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze, deduplicating across snapshots but not within them."""
    lake = bronze_lake(spark, data_dir)
    ingest.rebuild_silver(lake)
    return lake.silver.daily.read().select(*LINE_COLUMNS, "revenue", "ds")


SILVER_REBUILD_FROM_BRONZE_SQL = f"""
WITH {sql.LANDED_LINES_CTE}
SELECT {sql.LINE_COLUMNS}, quantity * price AS revenue, ds
FROM landed_lines
QUALIFY ds = min(ds) OVER (PARTITION BY {sql.LINE_COLUMNS})
"""


def transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver, keeping each line's earliest ingestion time and occurrence count."""
    return gold.store_deduplicated_lines(
        Lakehouse.scratch(spark), silver_lines(spark, data_dir)
    )


TRANSACTIONS_DEDUP_SQL = f"""
SELECT {sql.LINE_COLUMNS}, min(ingested_at) AS ingested_at, quantity * price AS revenue,
       count(*) AS copies
FROM retail_transactions
GROUP BY {sql.LINE_COLUMNS}
"""


def order_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each landing row as a JSON event and return the payloads with decoded fields."""
    landing = landing_zone(spark, data_dir)
    topic = FileTopic(spark, create_scratch_path(spark, "topic"))
    ingest.publish_orders(landing, landing.run_dates(), topic)
    return with_event_fields(topic.messages.read().select("payload"))


# Excludes the payload, whose whitespace and escaping depend on the JSON encoder.
PUBLISHED_VALUES_SQL = f"""
WITH {sql.RAW_ROWS_CTE}
SELECT * EXCLUDE (ds) REPLACE ({sql.parse_integer_sql("quantity")} AS quantity, {sql.parse_decimal_sql("price")} AS price)
FROM raw_rows
"""
