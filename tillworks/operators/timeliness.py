"""SLA checks for table freshness and late-arriving data."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date, when

from tillworks.functions.times import seconds_between, timestamp_literal
from tillworks.operators.dedup import deduplicate_lines
from tillworks.operators.ordering import with_prefix_max
from tillworks.operators.sales import filter_dated_lines
from tillworks.sources.frames import materialize

# A day's sales are due by 6 am the next day, which is 30 hours after the day began. Order events
# are due within two minutes, and streaming window aggregations allow ten minutes for late events.
DAILY_DEADLINE = timedelta(hours=30)
STREAM_LAG_TARGET = timedelta(minutes=2)
ALLOWED_LATENESS = timedelta(minutes=10)


class FreshnessSla(NamedTuple):
    """Freshness SLA for a table: its latest `time_column` value must be less than `limit` old."""

    table_name: str
    rows: DataFrame
    time_column: str
    limit: timedelta


def table_freshness(slas: Sequence[FreshnessSla], as_of: datetime) -> DataFrame:
    """Report each table's lag behind `as_of`. Later rows are counted but do not affect the lag."""
    as_of_time = timestamp_literal(as_of)

    def measure_freshness(sla: FreshnessSla) -> DataFrame:
        row_time = col(sla.time_column)
        latest_time = F.max(when(row_time <= as_of_time, row_time))
        lag_seconds = seconds_between(latest_time, as_of_time)
        limit_seconds = int(sla.limit.total_seconds())
        return sla.rows.agg(
            lit(sla.table_name).alias("table_name"),
            latest_time.alias("newest"),
            lag_seconds.alias("lag_seconds"),
            lit(limit_seconds).cast("bigint").alias("limit_seconds"),
            coalesce(lag_seconds < limit_seconds, lit(False)).alias("fresh"),
            count_if(row_time > as_of_time).alias("later_rows"),
        )

    return reduce(DataFrame.union, map(measure_freshness, slas))


def check_load_sla(lines: DataFrame, deadline: timedelta = DAILY_DEADLINE) -> DataFrame:
    """Report whether each sale date was fully loaded on time. Reloads do not count as late."""
    due_at = to_date("invoice_date").cast("timestamp_ntz") + lit(deadline)
    late_count = count_if(col("ingested_at") > due_at)
    return (
        deduplicate_lines(filter_dated_lines(lines))
        .groupBy(to_date("invoice_date").alias("sale_date"))
        .agg(
            count("*").alias("line_count"),
            late_count.alias("late_lines"),
            F.min("ingested_at").alias("first_loaded_at"),
            F.max("ingested_at").alias("last_loaded_at"),
            (late_count == 0).alias("sla_met"),
        )
    )


def find_late_events(
    orders: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return decoded messages more than `lateness` behind the maximum event time seen before them."""
    # Range partitioning reads its input twice, so materialize it to decode each message only once.
    events = materialize(
        orders.select("message_id", "invoice_id", "invoice_date", "arrived_at")
    )
    lag_seconds = seconds_between(col("invoice_date"), col("newest_before"))
    arrival_order = ["arrived_at", "message_id"]
    return (
        with_prefix_max(
            filter_dated_lines(events), "newest_before", "invoice_date", arrival_order
        )
        .filter(col("newest_before") > col("invoice_date") + lit(lateness))
        .withColumn("behind_seconds", lag_seconds.cast("bigint"))
    )
