"""Queries for the persisted gold tables: the star schema and its aggregate tables."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import RejectedFileError
from tillworks.operators import conform, sales, star
from tillworks.plans import gold
from tillworks.plans.daily import load_date_to_gold
from tillworks.plans.product_totals import MonthlyProductTotals
from tillworks.queries import sql_parts as sql
from tillworks.queries.ingestion import LANDING_QUALITY_GATE_SQL
from tillworks.queries.inputs import (
    bronze_lake,
    landing_zone,
    silver_lake,
    silver_lines,
)
from tillworks.sources.extracts import read_extract
from tillworks.sources.lakehouse import Lakehouse

_CUSTOMER_VERSIONS = f"""{sql.CUSTOMER_LINES_CTE},
observations AS (
    SELECT customer_id, invoice_date AS observed_at, country
    FROM customer_lines
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, invoice_date ORDER BY invoice_id DESC, country DESC NULLS LAST
    ) = 1
),
{sql.VERSIONS_CTE}"""

_DAILY_TOTALS = f"""
SELECT invoice_date::DATE AS sale_date, count(DISTINCT invoice_id) AS total_orders,
       {sql.REVENUE_SQL} AS total_revenue, sum(quantity)::BIGINT AS total_items_sold"""

_LINE_TOTALS = f"""count(*) AS line_count, count(DISTINCT invoice_id) AS order_count,
       sum(quantity)::BIGINT AS units, {sql.REVENUE_SQL} AS revenue"""


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension from sales, with a new version per country change."""
    return gold.store_customer_dimension(
        Lakehouse.scratch(spark), silver_lines(spark, data_dir)
    )


DIM_CUSTOMER_SCD2_SQL = f"""
WITH {_CUSTOMER_VERSIONS}
SELECT customer_key, customer_id, version_no, country, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM versions
"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: latest description and price, category, first and last sale."""
    source_lines = star.select_product_source_lines(silver_lines(spark, data_dir))
    catalog = read_extract(spark, data_dir, "product_catalog")
    return gold.store_product_dimension(Lakehouse.scratch(spark), source_lines, catalog)


DIM_PRODUCT_SQL = """
SELECT 'P:' || product_id AS product_key, product_id,
       last(description ORDER BY invoice_date NULLS FIRST, invoice_id, description)
           FILTER (description IS NOT NULL) AS description,
       last(price ORDER BY invoice_date NULLS FIRST, invoice_id, price)
           FILTER (price IS NOT NULL) AS price,
       category, min(invoice_date) AS first_sale, max(invoice_date) AS last_sale
FROM retail_transactions LEFT JOIN product_catalog USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, category
"""


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table, with each line's product key and point-in-time customer key."""
    lake = Lakehouse.scratch(spark)
    lines = silver_lines(spark, data_dir)
    customers = gold.store_customer_dimension(lake, lines)
    return gold.store_order_fact(lake, lines, customers).drop("sale_month")


FACT_ORDERS_SQL = f"""
WITH {_CUSTOMER_VERSIONS}
SELECT invoice_id, product_id, l.customer_id, invoice_date, quantity, price,
       quantity * price AS revenue, valid_from AS version_from, v.country AS version_country,
       customer_key, 'P:' || product_id AS product_key
FROM retail_transactions l
LEFT JOIN versions v ON l.customer_id = v.customer_id
    AND invoice_date >= valid_from AND invoice_date < coalesce(valid_to, 'infinity')
"""


def gold_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the star schema and return the monthly mart by category and home country."""
    catalog = read_extract(spark, data_dir, "product_catalog")
    return gold.refresh_star(silver_lake(spark, data_dir), catalog)


GOLD_STAR_REFRESH_SQL = f"""
WITH lines AS (
    SELECT DISTINCT {sql.LINE_COLUMNS} FROM retail_transactions WHERE invoice_date IS NOT NULL
),
homes AS (
    SELECT customer_id,
           last(country ORDER BY invoice_date, invoice_id, country NULLS FIRST) AS home
    FROM lines
    GROUP BY customer_id
)
SELECT date_trunc('month', invoice_date)::DATE AS sale_month,
       coalesce(category, 'unknown') AS category, coalesce(home, 'unknown') AS home_country,
       {_LINE_TOTALS}
FROM lines LEFT JOIN homes USING (customer_id) LEFT JOIN product_catalog USING (product_id)
GROUP BY 1, 2, 3
"""


def daily_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing file into the star schema and return the facts joined to their dimensions.

    Rejected dates are reported and skipped, as is the day after the last, which has no file.
    """
    lake = silver_lake(spark, data_dir)
    landing = landing_zone(spark, data_dir)
    catalog = read_extract(spark, data_dir, "product_catalog")
    gold.build_star(lake, catalog)
    run_dates = landing.run_dates()
    for run_date in [
        *run_dates,
        max(run_dates, default=date.today()) + timedelta(days=1),
    ]:
        with suppress(RejectedFileError):
            load_date_to_gold(lake, landing, run_date, catalog)
    fact, customers, products = gold.read_star(lake)
    customer_versions = customers.selectExpr(
        "customer_key",
        "valid_from AS version_from",
        "valid_to AS version_to",
        "country AS version_country",
    )
    products = products.selectExpr("product_key", "price AS latest_price", "category")
    order_lines = fact.drop("version_from", "version_country", "sale_month")
    all_columns = [*order_lines.columns, *customer_versions.columns, *products.columns]
    output_columns = [name for name in all_columns if not name.endswith("_key")]
    return star.with_dimensions(order_lines, customer_versions, products).select(
        *output_columns
    )


DAILY_LANDING_TO_GOLD_SQL = f"""
WITH {sql.LANDED_LINES_CTE},
history AS (SELECT {sql.LINE_COLUMNS} FROM main.retail_transactions),
retail_transactions AS (
    SELECT * FROM history
    UNION ALL (
        SELECT {sql.LINE_COLUMNS} FROM landed_lines
        WHERE ds IN (SELECT ds FROM ({LANDING_QUALITY_GATE_SQL}) WHERE file_passed)
        EXCEPT SELECT * FROM history
    )
)
SELECT invoice_id, f.product_id, f.customer_id, invoice_date, quantity, f.price, revenue,
       version_from, valid_to AS version_to, version_country, p.price AS latest_price, category
FROM ({FACT_ORDERS_SQL}) f
LEFT JOIN ({DIM_CUSTOMER_SCD2_SQL}) USING (customer_key)
LEFT JOIN ({DIM_PRODUCT_SQL}) p USING (product_key)
"""


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema and check referential integrity between facts and dimensions."""
    lake = silver_lake(spark, data_dir)
    gold.refresh_star(lake, read_extract(spark, data_dir, "product_catalog"))
    return gold.check_star_integrity(lake)


# A correct refresh has no violations, so only the evaluated row counts depend on the data.
STAR_INTEGRITY_REPORT_SQL = f"""
SELECT unnest(['product_exists', 'version_exists', 'version_covers_sale', 'one_current_version'])
           AS rule,
       unnest([count(product_id), count(buyer), count(buyer), count(DISTINCT buyer)]) AS evaluated,
       0::BIGINT AS unexpected, true AS success
FROM (
    SELECT DISTINCT {sql.LINE_COLUMNS}, if(invoice_date IS NULL, NULL, customer_id) AS buyer
    FROM retail_transactions
)
"""


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the authoritative daily order, revenue, item and line totals from bronze."""
    return gold.refresh_daily_sales(bronze_lake(spark, data_dir))


DAILY_AGGREGATES_SQL = f"""
WITH {sql.LANDED_LINES_CTE}
{_DAILY_TOTALS}, count(*) AS line_count
FROM landed_lines
WHERE invoice_date IS NOT NULL
GROUP BY sale_date
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize monthly product totals from silver, then update them incrementally by run date."""
    lake = silver_lake(spark, data_dir)
    totals = MonthlyProductTotals(lake)
    totals.create_if_absent()
    landed_lines = conform.parse_raw_lines(
        read_extract(spark, data_dir, "landing_rows")
    )
    lake.silver.daily.append(conform.with_load_columns(landed_lines))
    totals.apply(lake.silver.daily.run_dates())
    return totals.read()


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.LANDED_LINES_CTE},
lines AS (
    SELECT {sql.LINE_COLUMNS} FROM retail_transactions
    UNION ALL SELECT {sql.LINE_COLUMNS} FROM landed_lines
)
SELECT date_trunc('month', invoice_date)::DATE AS sale_month,
       coalesce(product_id, 'unknown') AS product_id, {_LINE_TOTALS}
FROM lines
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
"""


def gold_query_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the three latest sales days for a dashboard, using a view over a gold table path."""
    table = Lakehouse.scratch(spark).gold("daily_sales")
    table.replace(sales.daily_totals(silver_lines(spark, data_dir)).drop("line_count"))
    table.create_view("daily_sales")
    return spark.sql("SELECT * FROM daily_sales ORDER BY sale_date DESC LIMIT 3")


GOLD_QUERY_BY_PATH_SQL = f"""
{_DAILY_TOTALS}
FROM retail_transactions
WHERE invoice_date IS NOT NULL
GROUP BY sale_date
ORDER BY sale_date DESC
LIMIT 3
"""
