"""Detect and remove duplicate invoice lines.

Lines have no primary key, so duplicates are matched by null-safe equality on all eight columns.
Every operator pre-aggregates a heavily duplicated line, so each task shuffles only one row for it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from tillworks.functions.measures import line_revenue
from tillworks.functions.times import date_literal, is_in_dates
from tillworks.operators.conform import empty_as_null, parse_field
from tillworks.operators.skew import detect_hot_keys, lookup, num_partitions_for
from tillworks.schemas import LINE_COLUMNS, RAW_FIELDS
from tillworks.sources.frames import materialize


def _count_copies(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(*LINE_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"), count("*").alias("copies"))
        .select(*LINE_COLUMNS, "ingested_at", line_revenue().alias("revenue"), "copies")
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, with its earliest `ingested_at` and number of `copies`.

    Most lines are unique, so map-side aggregation would hold a whole input split in memory for no
    benefit. Lines are repartitioned by invoice first, which also co-locates each invoice's lines
    for better compression. Only invoices that are hot keys are aggregated map-side.
    """
    invoice_hash = xxhash64("invoice_id")
    num_partitions = num_partitions_for(lines)
    hot_keys = [key for key, _ in detect_hot_keys(lines, invoice_hash)]
    is_hot_key = invoice_hash.isin(hot_keys) if hot_keys else lit(False)
    repartitioned = lines.filter(~is_hot_key).repartition(num_partitions, "invoice_id")
    return _count_copies(repartitioned).union(_count_copies(lines.filter(is_hot_key)))


def _sale_date_filter(lines: DataFrame) -> Column:
    """Build a pushdown-friendly predicate for sale dates that are null or present in `lines`."""
    sold_at = col("invoice_date")
    sale_dates = lines.agg(collect_set(to_date(sold_at))).first()[0]
    if not sale_dates:
        return sold_at.isNull()
    start = date_literal(min(sale_dates)).cast("timestamp_ntz")
    return sold_at.isNull() | (
        (sold_at >= start) & is_in_dates(to_date(sold_at), sale_dates)
    )


def find_new_lines(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct `incoming` lines not in `existing`, each with its earliest `ds` and
    the other column values from that `ds`.

    `existing` is the full history and far larger than `incoming`, so it is first filtered to the
    incoming invoices. Both sides are then aggregated together; a null `ds` marks an existing line.
    """
    invoice_hash = xxhash64("invoice_id", "invoice_date").alias("invoice")
    invoices = materialize(incoming.select(invoice_hash, "invoice_date").distinct())
    date_matches = existing.filter(_sale_date_filter(invoices)).select(
        *LINE_COLUMNS, invoice_hash
    )
    invoice_matches = lookup(
        date_matches, invoices.select("invoice"), ["invoice"], "left_semi"
    )
    candidates = invoice_matches.select(*LINE_COLUMNS)
    passthrough_cols = incoming.drop(*LINE_COLUMNS, "ds").columns
    earliest_values = (
        F.min(struct("ds", name))[name].alias(name) for name in passthrough_cols
    )
    return (
        incoming.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.min("ds").alias("ds"),
            *earliest_values,
            bool_or(isnull("ds")).alias("is_held")
        )
        .filter(~col("is_held"))
        .drop("is_held")
    )


def remove_snapshot_overlap(lines: DataFrame) -> DataFrame:
    """Keep all copies of each line from its earliest `ds` and drop those from later snapshots.

    The lookup table only contains lines that appear in multiple snapshots. As long as it is small,
    the retained rows are not shuffled and stay in the files of their `ds`.
    """
    # Struct equality is null-safe per field, so the whole line can be used as a join key.
    join_key = struct(*LINE_COLUMNS).alias("line")
    overlap = materialize(
        lines.groupBy(*LINE_COLUMNS)
        .agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
        .filter(col("first_ds") < col("last_ds"))
        .select(join_key, "first_ds")
    )
    passthrough_cols = lines.drop(*LINE_COLUMNS).columns
    return (
        lookup(lines.select(join_key, *passthrough_cols), overlap, ["line"])
        .filter(col("ds") == coalesce("first_ds", "ds"))
        .select("line.*", *passthrough_cols)
    )


def audit_redeliveries(raw: DataFrame) -> DataFrame:
    """Count the raw rows per `ds` that are new, duplicated in the file, redelivered or backdated.

    A row is backdated if its sale date is more than one day before its run date.
    """
    # Aggregate duplicates first, so the window sees each distinct row at most once per run date.
    deliveries = (
        empty_as_null(raw)
        .groupBy(*RAW_FIELDS, "ds")
        .agg(count("*").alias("copies"))
        .withColumn("first_ds", F.min("ds").over(Window.partitionBy(*RAW_FIELDS)))
        .select("ds", "copies", "first_ds", parse_field("invoicedate").alias("sold_at"))
    )
    is_new = col("ds") == col("first_ds")
    is_backdated = datediff("ds", to_date("sold_at")) > 1
    copies = col("copies")
    return deliveries.groupBy("ds").agg(
        F.sum(copies).alias("row_count"),
        F.sum(when(is_new, 0).otherwise(copies)).alias("redelivered_rows"),
        count_if(is_new).alias("new_rows"),
        F.sum(when(is_new, copies - 1).otherwise(0)).alias("repeated_rows"),
        F.sum(when(is_backdated, copies).otherwise(0)).alias("backdated_rows"),
        F.min("sold_at").alias("oldest_sale"),
    )
