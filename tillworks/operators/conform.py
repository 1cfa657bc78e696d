"""Parse raw string fields into typed invoice lines."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, get, when

from tillworks.functions.measures import line_revenue
from tillworks.functions.text import decimal_number, non_empty, wall_time, whole_number
from tillworks.functions.times import lookup_by_date, timestamp_literal, utc_now
from tillworks.schemas import LINE_COLUMNS, RAW_FIELDS, SOURCE_DS_COLUMN

_RESERVED_COLUMNS = {*LINE_COLUMNS, "ingested_at", "revenue", "file_id"}
_PARSERS = {"quantity": whole_number, "invoicedate": wall_time, "price": decimal_number}


def parse_field(field: str) -> Column:
    """Parse a raw field to its silver type, returning null if it is empty or malformed."""
    return _PARSERS.get(field, non_empty)(col(field))


def typed_columns() -> list[Column]:
    """Return all eight raw fields with their silver names and types."""
    return [
        parse_field(field).alias(name) for field, name in zip(RAW_FIELDS, LINE_COLUMNS)
    ]


def empty_as_null(raw: DataFrame) -> DataFrame:
    """Replace empty strings in the raw fields with null, matching the CSV reader."""
    return raw.withColumns({field: non_empty(col(field)) for field in RAW_FIELDS})


def parse_raw_lines(raw: DataFrame) -> DataFrame:
    """Parse the eight raw fields of rows that have an invoice, passing other columns through.

    Duplicates, returns, guest purchases and rows with malformed values are all kept.
    """
    passthrough_cols = [name for name in raw.columns if name not in RAW_FIELDS]
    return raw.filter(col("invoice") != "").select(*typed_columns(), *passthrough_cols)


def with_load_columns(
    lines: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the silver columns `ingested_at` and `revenue` to typed invoice lines."""
    load_timestamp = timestamp_literal(ingested_at or utc_now())
    return lines.withColumns({"ingested_at": load_timestamp, "revenue": line_revenue()})


def extra_columns(headers: Mapping[date, Sequence[str]]) -> dict[str, Column]:
    """Build string columns for header fields after the eighth, using `ds` and `more_fields`.

    Names are lowercased, and the first occurrence of a duplicate name is used. Unnamed fields
    and names reserved by the silver table are skipped.
    """
    indexes_by_column: dict[str, dict[date, int]] = {}
    for run_date, names in sorted(headers.items()):
        for index, name in enumerate(map(str.lower, names[len(RAW_FIELDS) :])):
            if name and name not in _RESERVED_COLUMNS:
                stored_name = SOURCE_DS_COLUMN if name == "ds" else name
                indexes_by_column.setdefault(stored_name, {}).setdefault(
                    run_date, index
                )
    return {
        name: non_empty(get("more_fields", lookup_by_date(col("ds"), index_by_date)))
        for name, index_by_date in indexes_by_column.items()
    }


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed checks (an empty string for valid rows).

    Negative quantities (returns), missing customers (guests) and missing prices are all
    considered valid.
    """
    is_valid_price = coalesce(parse_field("price") >= 0, col("price").isNull())
    rejection_rules = {
        "no_invoice": col("invoice").isNull(),
        "no_stockcode": col("stockcode").isNull(),
        "bad_quantity": parse_field("quantity").isNull(),
        "bad_date": parse_field("invoicedate").isNull(),
        "bad_price": ~is_valid_price,
    }
    reasons = concat_ws(
        ",", *(when(failed, name) for name, failed in rejection_rules.items())
    )
    return empty_as_null(raw).withColumn("reasons", reasons)
