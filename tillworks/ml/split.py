"""Exact, deterministic stratified splits.

`sampleBy` only gives approximate sizes, and a window partitioned by class would send half of
all customers to one task. Instead, rows are ordered by a seeded hash of their key. Row counts
per hash bucket identify the bucket containing each split boundary, and only that bucket is
ranked to find the boundary row. Splits are then assigned by comparing against a few constants.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

SEED = 42
DEFAULT_HOLDOUT_FRACTIONS = {"test": Fraction(1, 5)}

_BUCKET_BITS = 10


def _allocate_class_quotas(
    class_counts: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate a fraction of all rows (rounded up) to classes by the largest remainder method."""
    total = sum(class_counts.values())
    sample_size = math.ceil(total * fraction)
    exact = {
        label: Fraction(size * sample_size, total)
        for label, size in class_counts.items()
    }
    quotas = {label: math.floor(value) for label, value in exact.items()}
    by_remainder = sorted(
        exact, key=lambda label: (quotas[label] - exact[label], label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass(frozen=True)
class Split:
    """A DataFrame with a `split` name column, and the per-class row counts of each split."""

    rows: DataFrame
    sizes: Mapping[str, Counter[int]]

    def population(self) -> Counter[int]:
        """Return the row count per class across all splits."""
        return sum(self.sizes.values(), Counter())

    def with_class_weights(self) -> DataFrame:
        """Add `class_weight`, balanced over the training split and null for all other splits."""
        weight = when(
            col("split") == "train", balanced_class_weight(self.sizes["train"])
        )
        return self.rows.withColumn("class_weight", weight)


def compute_split_sizes(
    class_counts: Counter[int], held_out: Mapping[str, Fraction]
) -> dict[str, Counter[int]]:
    """Return the per-class row counts of each split.

    Cumulative fractions are used so that rounding errors do not accumulate.
    """
    sizes, allocated = {}, Counter()
    for name, cumulative_fraction in zip(held_out, accumulate(held_out.values())):
        sizes[name] = (
            Counter(_allocate_class_quotas(class_counts, cumulative_fraction))
            - allocated
        )
        allocated += sizes[name]
    return sizes | {"train": class_counts - allocated}


def _locate_rank(buckets: list[Row], label: int, rank: int) -> tuple[int, int, int]:
    """Convert a rank within a class to (label, bucket, rank within the bucket)."""
    for _, bucket, size in (row for row in buckets if row.label == label):
        if rank <= size:
            break
        rank -= size
    return label, bucket, rank


def _matches_any(columns: list[str], values: Iterable[tuple]) -> Column:
    matches = (struct(*columns) == struct(*map(lit, value)) for value in values)
    return reduce(or_, matches, lit(False))


def _collect_rows_at_ranks(
    hashed: DataFrame, positions: Collection[tuple[int, int, int]]
) -> list[Row]:
    """Collect the rows at the given (label, bucket, rank) positions, ranking only those buckets."""
    if not positions:
        return []
    bucket_window = Window.partitionBy("label", "bucket").orderBy("draw", "key")
    return (
        hashed.filter(
            _matches_any(["label", "bucket"], (position[:2] for position in positions))
        )
        .withColumn("place", row_number().over(bucket_window))
        .filter(_matches_any(["label", "bucket", "place"], positions))
        .collect()
    )


def stratified_split(
    customers: DataFrame,
    held_out: Mapping[str, Fraction] = DEFAULT_HOLDOUT_FRACTIONS,
    seed: int = SEED,
) -> Split:
    """Assign customers to the holdout splits and 'train', stratified by `churned`.

    The input is scanned three times, so pass a stored or materialized DataFrame.
    """
    key = col("customer_id")
    label = col("churned")
    key_hash = xxhash64(lit(seed), key)
    hashed = customers.select(
        label.alias("label"),
        shiftright(key_hash, 64 - _BUCKET_BITS).cast("int").alias("bucket"),
        key_hash.alias("draw"),
        key.alias("key"),
    )
    buckets = sorted(hashed.groupBy("label", "bucket").count().collect())
    class_counts = sum(
        (Counter({value: size}) for value, _, size in buckets), Counter()
    )
    sizes = compute_split_sizes(class_counts, held_out)

    split_by_cutoff, allocated = {}, Counter()
    for name in held_out:
        allocated += sizes[name]
        split_by_cutoff |= {
            _locate_rank(buckets, value, allocated[value]): name
            for value in sizes[name]
        }

    split = lit("train")
    for cutoff in sorted(_collect_rows_at_ranks(hashed, split_by_cutoff), reverse=True):
        within_cutoff = (key_hash < cutoff.draw) | (
            (key_hash == cutoff.draw) & (key <= cutoff.key)
        )
        name = split_by_cutoff[cutoff.label, cutoff.bucket, cutoff.place]
        split = when((label == cutoff.label) & within_cutoff, name).otherwise(split)
    return Split(customers.withColumn("split", split), sizes)


def select_split(df: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named split."""
    return df.filter(col("split") == name)


def balanced_class_weight(class_counts: Mapping[int, int]) -> Column:
    """Return the balanced class weight: total rows / (number of classes * rows in the class)."""
    weight = lit(None).cast("double")
    for label, size in class_counts.items():
        class_weight = sum(class_counts.values()) / (len(class_counts) * size)
        weight = when(col("churned") == label, class_weight).otherwise(weight)
    return weight
