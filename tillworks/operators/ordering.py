"""Exact global ranks and running aggregates without a single-partition window.

The table is range-partitioned by the sort order. Window functions run within each partition
(`_slice`), and one summary row per partition supplies the offset from preceding partitions. The
number of shuffle partitions therefore bounds how many rows are collected and broadcast.
"""

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    rank,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillworks.sources.frames import materialize, create_local_dataframe


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition IDs stable across reads.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def _repartition_by_slice(df: DataFrame, summaries: Sequence[Row]) -> DataFrame:
    """Give each `_slice` its own task; a window's hash partitioning would put several in one."""
    return df.repartitionById(
        max((row[0] for row in summaries), default=0) + 1, "_slice"
    )


def _with_prefix_aggregate(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    combine_func: Callable,
) -> DataFrame:
    """Aggregate preceding rows in the same partition (`_in_slice`) and prior ones (`_carried`)."""
    partitioned = _range_partition(df, order_by)
    totals = sorted(partitioned.groupBy("_slice").agg(agg_func(value_col)).collect())
    running_totals = accumulate((total for _, total in totals), combine_func)
    offsets_df = create_local_dataframe(
        df.sparkSession,
        zip((partition_id for partition_id, _ in totals[1:]), running_totals),
        f"_slice int, _carried {df.schema[value_col].dataType.simpleString()}",
    )
    window = Window.partitionBy("_slice").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _repartition_by_slice(partitioned, totals)
        .withColumn("_in_slice", agg_func(value_col).over(preceding_window))
        .join(broadcast(offsets_df), "_slice", "left")
    )


def _max_non_null(*values):
    return max((value for value in values if value is not None), default=None)


def with_prefix_max(
    df: DataFrame, output_col: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the maximum of `value_col` over all preceding rows in a total order, ignoring nulls."""
    partials = _with_prefix_aggregate(df, value_col, order_by, F.max, _max_non_null)
    return partials.select(
        *df.columns, greatest("_in_slice", "_carried").alias(output_col)
    )


def with_prefix_sum(
    df: DataFrame, output_col: str, count_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the sum of `count_col`, a non-null bigint, over all preceding rows in a total order."""
    partials = _with_prefix_aggregate(df, count_col, order_by, F.sum, operator.add)
    total = zeroifnull("_in_slice") + zeroifnull("_carried")
    return partials.select(*df.columns, total.alias(output_col))


def with_descending_rank(
    df: DataFrame, output_col: str, value: Column, unique_key: str
) -> DataFrame:
    """Add the global rank by `value` descending, nulls last. Ties share a rank and leave gaps.

    `unique_key` spreads rows with a skewed value across multiple partitions.
    """
    descending = desc_nulls_last("_value")
    partitioned = _range_partition(
        df.withColumn("_value", value), [descending, unique_key]
    )
    summaries = (
        partitioned.groupBy("_slice", "_value")
        .count()
        .groupBy("_slice")
        .agg(F.sum("count"), F.min(struct("_value", "count")))
        .collect()
    )
    # Ties can span partitions: rows matching the previous partition's last value inherit its rank.
    offsets = []
    row_offset = 0
    tied_value = None
    tied_rank = None
    for partition_id, row_count, (last_value, last_count) in sorted(
        summaries, key=lambda row: row[0]
    ):
        offsets.append((partition_id, row_offset, tied_value, tied_rank))
        row_offset += row_count
        if tied_rank is None or last_value != tied_value:
            tied_value = last_value
            tied_rank = row_offset - last_count + 1
    value_type = partitioned.schema["_value"].dataType.simpleString()
    offsets_df = create_local_dataframe(
        df.sparkSession,
        offsets,
        f"_slice int, _rows_before bigint, _tied_value {value_type}, _tied_rank bigint",
    )
    inherited_rank = when(
        col("_value").eqNullSafe(col("_tied_value")), col("_tied_rank")
    )
    offset_rank = col("_rows_before") + rank().over(
        Window.partitionBy("_slice").orderBy(descending)
    )
    joined = _repartition_by_slice(partitioned, summaries).join(
        broadcast(offsets_df), "_slice"
    )
    return joined.select(
        *df.columns, coalesce(inherited_rank, offset_rank).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group in a total order, numbered by `place`.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so even a
    skewed group shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
