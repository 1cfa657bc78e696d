"""Deduplication keeps partition sizes bounded regardless of the data distribution."""

import pytest
from pyspark.sql.functions import spark_partition_id, to_date

from tests.builders import (
    parse_timestamp,
    make_five_line_invoices,
    make_invoice_line,
    make_invoice_lines_df,
)
from tests.compare import assert_same_rows
from tests.work import measured
from tillworks.operators import dedup, skew
from tillworks.sources.frames import materialize


def test_partition_size_does_not_grow_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000, raising=False)
    row_count = 3000 * spark.sparkContext.defaultParallelism
    deduplicated_df = dedup.deduplicate_lines(
        materialize(make_five_line_invoices(spark, row_count))
    )
    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 1500


@pytest.mark.parametrize("invoice", ["9", None])
def test_heavily_duplicated_line_is_aggregated_before_shuffle(
    spark, monkeypatch, invoice
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    first_ts = parse_timestamp("2025-11-24 12:00")
    later_ts = make_invoice_line()["ingested_at"]
    duplicates = [make_invoice_line(invoice_id=invoice)] * 1999 + [
        make_invoice_line(invoice_id=invoice, ingested_at=first_ts)
    ]
    lines_df = materialize(
        make_invoice_lines_df(
            spark, [*duplicates, make_invoice_line(), make_invoice_line()]
        ).coalesce(2)
    )
    with measured(spark) as metrics:
        actual = (
            dedup.deduplicate_lines(lines_df)
            .select("invoice_id", "ingested_at", "copies")
            .collect()
        )
    assert_same_rows(actual, [(invoice, first_ts, 2000), ("1001", later_ts, 2)])
    assert metrics.shuffled_rows < 20


def test_existing_lines_of_unrelated_invoices_are_not_shuffled(spark):
    existing_df = materialize(make_five_line_invoices(spark, 5000))
    resent_line, new_line = (
        make_invoice_line(invoice_id="1", product_id=product_id, customer_id=None)
        for product_id in ("0", "P9")
    )
    incoming_df = make_invoice_lines_df(spark, [resent_line, new_line]).withColumn(
        "ds", to_date("ingested_at")
    )
    with measured(spark) as metrics:
        actual = (
            dedup.find_new_lines(incoming_df, existing_df)
            .select("product_id")
            .collect()
        )
    assert actual == [("P9",)] and metrics.shuffled_rows < 50
