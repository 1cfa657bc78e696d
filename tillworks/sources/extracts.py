"""Readers for source extracts: one Parquet file or folder per table, named after the table."""

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.sources.topics import stream_parquet

SCHEMAS = {
    "retail_transactions": schemas.LOADED_LINE_SCHEMA,
    "landing_rows": f"ds date, {schemas.RAW_LINE_SCHEMA}",
    "export_lines": schemas.EXPORT_LINE_SCHEMA,
    "live_orders": schemas.MESSAGE_SCHEMA,
    "crm_customers": schemas.ACCOUNT_SCHEMA,
    "customer_updates": schemas.ACCOUNT_UPDATE_SCHEMA,
    "crm_scores": schemas.SCORE_SCHEMA,
    "score_batches": schemas.SCORE_SCHEMA,
    "predict_requests": schemas.REQUEST_SCHEMA,
    "product_catalog": schemas.PRODUCT_SCHEMA,
}


def extract_path(data_dir: str, table: str) -> str:
    """Return the path of a table's extract under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(extract_path(data_dir, table))


def stream_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table directly from its extract, starting at the first file."""
    return stream_parquet(spark, extract_path(data_dir, table), SCHEMAS[table])
