"""Reports for the sales, product and customer dashboards, computed directly from silver."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import customer_value as value
from tillworks.operators import estimates, sales
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import silver_lines


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend of revenue, orders, units and customers."""
    return sales.monthly_trend(silver_lines(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS sale_month, {sql.REVENUE_SQL} AS revenue,
           count(DISTINCT invoice_id) AS order_count, sum(quantity)::BIGINT AS units,
           count(DISTINCT customer_id) AS customers
    FROM retail_transactions
    WHERE invoice_date IS NOT NULL
    GROUP BY sale_month
)
SELECT m.*, m.revenue - p.revenue AS revenue_change,
       (m.revenue - p.revenue) / nullif(abs(p.revenue), 0) AS growth_rate
FROM months m LEFT JOIN months p ON p.sale_month = m.sale_month - INTERVAL 1 MONTH
"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, returns, revenue, orders and customers by product."""
    return sales.product_totals(silver_lines(spark, data_dir))


PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_id,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       {sql.REVENUE_SQL} AS revenue, count(DISTINCT invoice_id) AS order_count,
       count(DISTINCT customer_id) AS customers,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM retail_transactions
WHERE product_id IS NOT NULL
GROUP BY product_id
"""


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and month."""
    return sales.top_products(silver_lines(spark, data_dir))


TOP_PRODUCTS_BY_COUNTRY_SQL = """
WITH products AS (
    SELECT coalesce(country, 'unknown') AS country,
           date_trunc('month', invoice_date)::DATE AS sale_month, product_id,
           round(sum(quantity * price), 4) AS revenue, sum(quantity)::BIGINT AS units
    FROM retail_transactions
    WHERE product_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity * price IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT country, sale_month,
       (row_number() OVER (
           PARTITION BY country, sale_month ORDER BY revenue DESC, product_id
       ))::INTEGER AS place,
       product_id, revenue, units
FROM products
QUALIFY place <= 10
"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime revenue, including order count and mean order value."""
    return value.rank_by_lifetime_value(silver_lines(spark, data_dir))


CUSTOMER_VALUE_SQL = f"""
WITH customers AS (
    SELECT customer_id, {sql.REVENUE_SQL} AS revenue, count(DISTINCT invoice_id) AS order_count,
           revenue / order_count AS mean_order_value,
           min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
    FROM retail_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, rank() OVER (ORDER BY round(revenue, 4) DESC NULLS LAST) AS value_rank FROM customers
"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.rfm_grades(silver_lines(spark, data_dir))


RFM_SEGMENTS_SQL = f"""
WITH {sql.CUSTOMER_LINES_CTE},
customers AS (
    SELECT customer_id,
           ((SELECT max(invoice_date) FROM customer_lines)::DATE - max(invoice_date)::DATE)::INTEGER
               AS recency_days,
           count(DISTINCT invoice_id) AS frequency,
           round(coalesce(sum(quantity * price), 0), 4) AS monetary
    FROM customer_lines
    GROUP BY customer_id
),
graded AS (
    SELECT *,
           count(*) OVER () AS n,
           (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // n)::INTEGER AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
    FROM customers
)
SELECT * EXCLUDE (n), concat(r_score, f_score, m_score) AS segment FROM graded
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by first purchase month."""
    return value.cohort_activity(silver_lines(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {sql.CUSTOMER_LINES_CTE},
members AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month
    FROM customer_lines
    GROUP BY customer_id
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, {sql.REVENUE_SQL} AS revenue
FROM customer_lines JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
"""


def approx_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders (approximate), revenue and items by month, country, both and overall."""
    return estimates.order_rollup(silver_lines(spark, data_dir))


# Computes the exact order counts that the Spark query approximates.
EXACT_ORDER_ROLLUP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, coalesce({month}, 'unknown') AS sale_month,
           coalesce({country}, 'unknown') AS country, count(DISTINCT invoice_id) AS total_orders,
           {sql.REVENUE_SQL} AS total_revenue, sum(quantity)::BIGINT AS total_items_sold
    FROM retail_transactions
    GROUP BY 1, 2, 3
    """
    for grain, month, country in (
        ("month_country", "strftime(invoice_date, '%Y-%m')", "country"),
        ("month", "strftime(invoice_date, '%Y-%m')", "'all'"),
        ("country", "'all'", "country"),
        ("total", "'all'", "'all'"),
    )
)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value for each month."""
    return estimates.order_value_quantiles(silver_lines(spark, data_dir))


# Returns each month's sorted order values, from which exact quantiles can be computed.
SORTED_ORDER_VALUES_SQL = f"""
WITH orders AS (
    SELECT date_trunc('month', min(invoice_date))::DATE AS sale_month, {sql.REVENUE_SQL} AS order_value
    FROM retail_transactions
    WHERE invoice_date IS NOT NULL AND quantity * price IS NOT NULL
    GROUP BY invoice_id
)
SELECT sale_month, list(order_value ORDER BY order_value) AS order_values
FROM orders
GROUP BY sale_month
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30- and 90-day active customers per day, as an early churn signal."""
    return estimates.active_customers(silver_lines(spark, data_dir))


# Computes the exact customer counts that the Spark query approximates.
EXACT_ACTIVE_CUSTOMERS_SQL = f"""
WITH {sql.CUSTOMER_LINES_CTE},
visits AS (
    SELECT customer_id, invoice_date::DATE AS day, count(*) AS lines
    FROM customer_lines
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date
    FROM visits
)
SELECT report_date, coalesce(sum(lines) FILTER (day = report_date), 0)::BIGINT AS line_count,
       count(DISTINCT customer_id) FILTER (day > report_date - 30) AS active_30,
       count(DISTINCT customer_id) AS active_90
FROM calendar LEFT JOIN visits ON day > report_date - 90 AND day <= report_date
GROUP BY report_date
"""
