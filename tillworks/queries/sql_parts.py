"""DuckDB SQL fragments shared by the `_SQL` statements."""

LINE_COLUMNS = "invoice_id, product_id, description, quantity, invoice_date, price, customer_id, country"


def parse_integer_sql(expr: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an integer, or NULL if it is invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {sql_type}), NULL)"


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or NULL if it is invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def time(expr: str) -> str:
    """Return SQL that parses a timestamp, or NULL unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def money_sum_sql(amount: str) -> str:
    """Return SQL that sums monetary amounts, treating a total within 1e-6 of zero as zero."""
    return f"CASE WHEN abs(sum({amount})) <= 1e-6 THEN 0 ELSE sum({amount}) END"


REVENUE_SQL = money_sum_sql("quantity * price")

RAW_ROWS_CTE = """
raw_rows AS (SELECT ds, nullif(COLUMNS(* EXCLUDE (ds)), '') FROM landing_rows)"""

LANDED_LINES_CTE = f"""{RAW_ROWS_CTE},
landed_lines AS (
    SELECT invoice AS invoice_id, stockcode AS product_id, description,
           {parse_integer_sql("quantity")} AS quantity, {time("invoicedate")} AS invoice_date,
           {parse_decimal_sql("price")} AS price, customer_id, country, ds
    FROM raw_rows
    WHERE invoice IS NOT NULL
)"""

ORDER_EVENTS_CTE = f"""
objects AS (
    SELECT message_id, arrived_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM live_orders
),
order_events AS (
    SELECT message_id, arrived_at,
           body ->> '$.Invoice' AS invoice_id,
           body ->> '$.StockCode' AS product_id,
           body ->> '$.Description' AS description,
           CASE WHEN json_type(body, '$.Quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.Quantity' AS INTEGER) END AS quantity,
           {time("(body ->> '$.InvoiceDate')")} AS invoice_date,
           CASE WHEN json_type(body, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN {parse_decimal_sql("(body ->> '$.Price')")} END AS price,
           body ->> '$."Customer ID"' AS customer_id,
           body ->> '$.Country' AS country
    FROM objects
)"""

CUSTOMER_LINES_CTE = """
customer_lines AS (
    SELECT * FROM retail_transactions WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
)"""

LABELLED_CTE = f"""{CUSTOMER_LINES_CTE},
timed_lines AS (
    SELECT *, (SELECT max(invoice_date) FROM customer_lines) - INTERVAL 180 DAY AS cutoff
    FROM customer_lines
),
labelled AS (
    SELECT customer_id,
           (cutoff::DATE - max(invoice_date)::DATE)::INTEGER AS recency_days,
           count(DISTINCT invoice_id) AS frequency,
           {REVENUE_SQL} AS monetary,
           (customer_id NOT IN (
               SELECT customer_id FROM timed_lines
               WHERE invoice_date > cutoff AND invoice_date <= cutoff + INTERVAL 90 DAY
           ))::INTEGER AS churned
    FROM timed_lines
    WHERE invoice_date < cutoff
    GROUP BY customer_id, cutoff
)"""

# Requires a preceding `observations` relation with customer_id, observed_at and country.
VERSIONS_CTE = """
version_starts AS (
    SELECT customer_id, country, observed_at AS valid_from
    FROM observations
    WINDOW history AS (PARTITION BY customer_id ORDER BY observed_at)
    QUALIFY row_number() OVER history = 1 OR country IS DISTINCT FROM lag(country) OVER history
),
versions AS (
    SELECT *, (row_number() OVER history)::INTEGER AS version_no,
           lead(valid_from) OVER history AS valid_to,
           'C:' || customer_id || '@' || valid_from AS customer_key
    FROM version_starts
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
)"""
