"""Helpers for naming and adding columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def quoted(name: str) -> str:
    """Quote `name` as a single Spark SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to `base_name` until it matches no lowercased column name in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, and block predicate pushdown through it.

    With a plain `withColumn`, pushdown inlines the expression into every downstream filter that
    uses it. Filters on a generator's output stay above it, so `expr` is evaluated once per row.
    """
    return df.select("*", explode_outer(array(expr)).alias(name))
