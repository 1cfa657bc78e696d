"""Batch and streaming transforms for order events, each one invoice line as a JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from tillworks.functions.json_text import extract_verbatim_fields, with_parsed_json
from tillworks.functions.measures import line_revenue
from tillworks.functions.text import finite_or_null, non_empty, wall_time
from tillworks.operators.conform import parse_field
from tillworks.schemas import HEADER, LINE_COLUMNS, RAW_FIELDS

# Event schema: all fields are strings except Quantity and Price.
EVENT_FIELDS = dict.fromkeys(HEADER, "string") | {"Quantity": "int", "Price": "double"}


def encode_events(raw_df: DataFrame) -> DataFrame:
    """Serialize rows to a JSON `payload`, with explicit nulls for empty or unparseable fields."""
    json_fields = [
        (non_empty(col(field)) if data_type == "string" else parse_field(field)).alias(
            key
        )
        for field, (key, data_type) in zip(RAW_FIELDS, EVENT_FIELDS.items())
    ]
    payload = to_json(struct(*json_fields), {"ignoreNullFields": "false"})
    return raw_df.select(payload.alias("payload"))


def with_event_fields(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into the eight raw columns, leaving the sale timestamp as a string.

    A missing or mistyped field becomes null without affecting the others. If the payload is not
    a single complete JSON object, all eight are null. Numbers, arrays and objects in a string
    field are preserved verbatim.
    """
    event = col("event")
    # A JSON number is never a valid timestamp, so InvoiceDate needs no verbatim extraction.
    json_fields = {key: event[key] for key in ("Quantity", "InvoiceDate")}
    json_fields["Price"] = finite_or_null(event["Price"])
    json_fields |= extract_verbatim_fields(
        event, col("payload"), set(HEADER) - set(json_fields)
    )
    raw_cols = [json_fields[key].alias(field) for field, key in zip(RAW_FIELDS, HEADER)]
    parsed = with_parsed_json(messages, "event", col("payload"), EVENT_FIELDS)
    return parsed.select(*messages.columns, *raw_cols)


def decode_orders(messages: DataFrame) -> DataFrame:
    """Replace each `payload` with typed invoice line columns and revenue, keeping all messages."""
    return (
        with_event_fields(messages)
        .drop("payload")
        .withColumnsRenamed(dict(zip(RAW_FIELDS, LINE_COLUMNS)))
        .withColumns(
            {"invoice_date": wall_time(col("invoice_date")), "revenue": line_revenue()}
        )
    )
