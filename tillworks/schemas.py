"""Column names and schemas for invoice lines and related tables.

All timestamps are `timestamp_ntz`, so results do not depend on the session time zone.
"""

# The eight invoice line fields, as named in the source (CSV header and JSON events), in bronze
# and in the conformed silver layer.
HEADER = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)
RAW_FIELDS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
)
LINE_COLUMNS = (
    "invoice_id",
    "product_id",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

RAW_LINE_SCHEMA = ", ".join(f"{name} string" for name in RAW_FIELDS)
SNAPSHOT_LINE_SCHEMA = f"{RAW_LINE_SCHEMA}, more_fields array<string>, header string"
TYPED_LINE_SCHEMA = (
    "invoice_id string, product_id string, description string, quantity int, "
    "invoice_date timestamp_ntz, price double, customer_id string, country string"
)
LOADED_LINE_SCHEMA = f"{TYPED_LINE_SCHEMA}, ingested_at timestamp_ntz"
SILVER_LINE_SCHEMA = f"{LOADED_LINE_SCHEMA}, revenue double"
# Silver name for a source column called `ds`, which would collide with the run date column.
SOURCE_DS_COLUMN = "ds (source)"

EXPORT_LINE_SCHEMA = "file_id bigint, line_no bigint, raw_line string"
MESSAGE_SCHEMA = "message_id bigint, arrived_at timestamp_ntz, payload string"
REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
PRODUCT_SCHEMA = "product_id string, product_name string, category string"
ACCOUNT_SCHEMA = (
    "customer_id string, full_name string, email string, phone string, billing_address string, "
    "card_number string, country string, updated_at timestamp_ntz"
)
ACCOUNT_UPDATE_SCHEMA = f"update_id bigint, {ACCOUNT_SCHEMA}, ds date"
SCORE_SCHEMA = (
    "customer_id string, churn_probability double, churn_label int, recency_days int, "
    "frequency int, monetary double, scored_at timestamp_ntz"
)
