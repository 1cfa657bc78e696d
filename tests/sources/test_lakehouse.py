"""Tests that reads of recent silver lines are complete and avoid redundant history scans."""

from datetime import date

from pyspark.sql.functions import lit

from tests.builders import parse_timestamp, make_invoice_line, make_invoice_lines_df
from tests.compare import assert_same_rows
from tests.work import measured
from tillworks.operators import conform
from tillworks.sources.frames import materialize
from tillworks.sources.lakehouse import Lakehouse


def test_history_is_rescanned_only_for_earlier_start_date(spark, tmp_path):
    recent_timestamps = [
        None,
        parse_timestamp("2025-09-01"),
        parse_timestamp("2025-09-30 23:59:59"),
        parse_timestamp("2025-10-01"),
        parse_timestamp("2025-11-20"),
    ]
    timestamps = recent_timestamps * 2 + [parse_timestamp("2024-01-01")] * 500
    history_df = materialize(
        make_invoice_lines_df(
            spark, [make_invoice_line(invoice_date=ts) for ts in timestamps]
        )
    )
    silver = Lakehouse(spark, str(tmp_path), history_df).silver
    daily_df = conform.with_load_columns(
        make_invoice_lines_df(spark, [make_invoice_line()])
    )
    for month, expect_scan in [
        (10, True),
        (11, False),
        (9, True),
        (10, False),
        (9, False),
    ]:
        silver.daily.append(daily_df.withColumn("ds", lit(date(2025, 11, 25))))
        timestamps.append(make_invoice_line()["invoice_date"])
        start_date = date(2025, month, 1)
        with measured(spark) as metrics:
            rows = silver.lines_since(start_date).select("invoice_date").collect()
        assert_same_rows(
            rows, [(ts,) for ts in timestamps if not ts or ts.date() >= start_date]
        )
        assert (metrics.read_rows > 500) == expect_scan
