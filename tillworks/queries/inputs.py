"""Shared query inputs, loaded from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.conform import empty_as_null
from tillworks.operators.events import decode_orders
from tillworks.sources.csv_files import LandingZone, restore_landing_files
from tillworks.sources.extracts import read_extract, stream_extract
from tillworks.sources.files import create_scratch_path
from tillworks.sources.lakehouse import Lakehouse


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines previously loaded into silver."""
    return read_extract(spark, data_dir, "retail_transactions")


def silver_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with silver seeded from previous loads."""
    return Lakehouse.scratch(spark, history=silver_lines(spark, data_dir))


def bronze_lake(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with bronze seeded from the archived landing rows."""
    lake = Lakehouse.scratch(spark)
    lake.bronze.append(empty_as_null(read_extract(spark, data_dir, "landing_rows")))
    return lake


def landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Restore the archived landing rows to one CSV file per run date, each with a header."""
    rows = read_extract(spark, data_dir, "landing_rows")
    return restore_landing_files(
        rows, f"{create_scratch_path(spark, 'restored')}/landing"
    )


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived order topic as a batch DataFrame of decoded events."""
    return decode_orders(read_extract(spark, data_dir, "live_orders"))


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived order topic as a streaming DataFrame of decoded events."""
    return decode_orders(stream_extract(spark, data_dir, "live_orders"))
