"""Builders for test rows, files and messages. All values are synthetic."""

import csv
import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillworks import schemas
from tillworks.sources.frames import create_local_dataframe

parse_timestamp = datetime.fromisoformat


def make_df(spark: SparkSession, schema: str, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_dataframe(
        spark,
        ([record.get(name) for name in column_names] for record in records),
        schema,
    )


def make_invoice_line(**overrides: object) -> dict:
    """Build the default typed invoice line, with optional field overrides."""
    defaults = (
        "1001",
        "P1",
        "mug",
        2,
        parse_timestamp("2025-11-24 10:00:00"),
        5.0,
        "7",
        "Norland",
    )
    return (
        dict(
            zip(schemas.LINE_COLUMNS, defaults),
            ingested_at=parse_timestamp("2025-11-25 04:00:00"),
        )
        | overrides
    )


def make_invoice_lines_df(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of typed invoice lines with the silver schema."""
    return make_df(spark, schemas.LOADED_LINE_SCHEMA, lines)


def make_five_line_invoices(spark: SparkSession, num_lines: int) -> DataFrame:
    """Build `num_lines` distinct lines in one partition. Every other invoice is a guest order."""
    overrides = {
        "invoice_id": "string(id div 5)",
        "product_id": "string(id % 5)",
        "customer_id": "if(id div 5 % 2 = 0, string(id div 5), NULL)",
    }
    base_df = spark.range(num_lines, numPartitions=1).crossJoin(
        make_invoice_lines_df(spark, [make_invoice_line()])
    )
    return base_df.withColumns(
        {name: expr(sql) for name, sql in overrides.items()}
    ).drop("id")


def make_raw_line(**overrides: str | None) -> dict:
    """Build the default invoice line as raw strings, with optional field overrides."""
    defaults = ("1001", "P1", "mug", "2", "2025-11-24 10:00:00", "5.0", "7", "Norland")
    return dict(zip(schemas.RAW_FIELDS, defaults)) | overrides


def payload(**overrides: object) -> str:
    """Serialize the default line as a JSON order event, with optional raw field overrides."""
    fields = make_raw_line() | {"quantity": 2, "price": 5.0} | overrides
    return json.dumps(dict(zip(schemas.HEADER, fields.values())))


def write_landing_file(
    landing_dir: Path, run_date: date, rows: Iterable[Mapping]
) -> None:
    """Write a CSV with a header to the date's landing partition, overwriting any previous file."""
    partition_dir = landing_dir / f"ds={run_date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    with open(partition_dir / "sales.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([schemas.HEADER, *(row.values() for row in rows)])
