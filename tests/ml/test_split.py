"""Test that stratified splits have exact sizes and are deterministic."""

import math
from collections import Counter
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tillworks.ml.split import compute_split_sizes, stratified_split


@given(st.dictionaries(st.integers(0, 1), st.integers(1, 10**12), min_size=1))
@example({0: 2, 1: 29})
def test_split_sizes_preserve_class_proportions(class_counts):
    fraction = Fraction(1, 5)
    sizes = compute_split_sizes(
        Counter(class_counts), {"test": fraction, "calibrate": fraction}
    )
    total_rows = sum(class_counts.values())
    assert sum(sizes.values(), Counter()) == class_counts
    assert sizes["test"].total() == math.ceil(total_rows * fraction)
    for label, size in class_counts.items():
        assert (
            abs(
                sizes["test"][label]
                - Fraction(size * sizes["test"].total(), total_rows)
            )
            < 1
        )
        assert abs(sizes["calibrate"][label] - size * fraction) < 2
        assert abs(sizes["train"][label] - size * 3 * fraction) < 2


def test_split_is_exact_and_depends_only_on_seed(spark):
    customers = spark.range(5042).select(
        col("id").cast("string").alias("customer_id"),
        (col("id") < 3404).cast("int").alias("churned"),
    )
    split = stratified_split(customers)
    rows = set(split.rows.collect())
    actual_sizes = {
        name: Counter(r.churned for r in rows if r.split == name)
        for name in split.sizes
    }
    assert (
        actual_sizes
        == split.sizes
        == {"test": {1: 681, 0: 328}, "train": {1: 2723, 0: 1310}}
    )
    assert set(stratified_split(customers.repartition(3)).rows.collect()) == rows
    assert set(stratified_split(customers, seed=1).rows.collect()) != rows
