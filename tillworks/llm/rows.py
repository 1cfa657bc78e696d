"""Helpers for joining operator results back to a DataFrame with arbitrary column names.

Operators work on narrow DataFrames with internal column names, so text is shuffled at most once.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    xxhash64,
)

from tillworks.functions.columns import quoted, unique_column_name
from tillworks.operators.ordering import with_prefix_sum
from tillworks.operators.skew import detect_hot_keys, salted_join
from tillworks.sources.frames import materialized


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or spaces."""
    return col(quoted(name))


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a join key that distinguishes documents even when ids are duplicated or null.

    The key is a struct, so null fields compare as equal. Keys sort by id, nulls last.
    """
    hash_inputs = [
        part
        for name in content_columns
        for part in (quoted_col(name), isnull(quoted_col(name)))
    ]
    doc_id = quoted_col(id_column)
    fields = {
        "lacks_id": isnull(doc_id),
        "id": doc_id,
        "content": xxhash64(*hash_inputs),
    }
    # Materialized keys are read back as nullable. Match that to avoid a cast and an extra shuffle.
    return struct(
        *(nullif(value, lit(None)).alias(name) for name, value in fields.items())
    )


def may_be_skewed(df: DataFrame, key: Column) -> bool:
    """Return whether a single `document_key` may account for a large fraction of the rows.

    A key can only be hot if its id is, and ids can be sampled without reading any text.
    """
    return bool(detect_hot_keys(df, xxhash64(key["id"])))


def join_document_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join `results` on each row's `document_key` and add the columns from `build_columns`.

    `results` must have at most one row per `key`. That row is passed to `build_columns` as a
    struct, which is null for unmatched rows. Pass `source` to sample keys for skew detection from a
    DataFrame that is cheaper to read than `df`.
    """
    key_column, result_column = (
        unique_column_name(df, base_name) for base_name in ("key", "found")
    )
    packed = results.select(
        col("key").alias(key_column),
        struct(*results.drop("key").columns).alias(result_column),
    )
    keyed = df.withColumn(key_column, key)
    source = df if source is None else source
    if may_be_skewed(source, key):
        joined = salted_join(
            keyed,
            packed,
            [key_column],
            "left",
            source=source.select(key.alias(key_column)),
        )
    else:
        joined = keyed.join(packed, key_column, "left")
    return joined.withColumns(dict(build_columns(col(result_column)))).drop(
        key_column, result_column
    )


def unpack_struct(
    df: DataFrame, struct_column: str, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Select the fields of `struct_column` plus `new_columns`, which replace same-named fields."""
    field_names = (
        name
        for name in df.schema[struct_column].dataType.names
        if name.lower() not in new_columns
    )
    return df.select(
        *(col(struct_column)[name].alias(name) for name in field_names),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def with_cumulative_offset(
    df: DataFrame, output_column: str, length_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's start offset: the sum of `length_column` over the preceding rows.

    Ties in `order_by` are broken by a unique row id, so any number of equal rows can be distributed
    across tasks.
    """
    tiebreaker = unique_column_name(df, "tie")
    with materialized(
        df.withColumn(tiebreaker, monotonically_increasing_id())
    ) as indexed:
        return with_prefix_sum(
            indexed, output_column, length_column, [*order_by, tiebreaker]
        ).drop(tiebreaker)
