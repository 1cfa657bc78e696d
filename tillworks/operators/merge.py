"""Upsert one table into another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all source rows plus unmatched target rows, using null-safe equality on `keys`."""
    source_keys = source.select(*(col(key).alias(f"_{key}") for key in keys))
    join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return target.join(source_keys, join_condition, "left_anti").unionByName(source)
