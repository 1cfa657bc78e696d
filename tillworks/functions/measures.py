"""Monetary, score and distinct-count measures shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    when,
    xxhash64,
)

UNKNOWN = "unknown"
NUM_PROBABILITY_BUCKETS = 10

# Tolerance for the floating-point error left in a sum when returns offset sales.
_MONEY_EPSILON = 1e-6
_MONEY_DECIMALS = 4

# 2^12 registers: at most 4 KB per sketch and a standard error of 1.6%, within the dashboards'
# 5% tolerance.
_SKETCH_PRECISION = 12


def line_revenue() -> Column:
    """Return quantity times price, unrounded, or null if either is null."""
    return col("quantity") * col("price")


def settled(total: Column) -> Column:
    """Return the monetary total, or exactly zero if it is within floating-point tolerance of zero."""
    return when(F.abs(total) <= _MONEY_EPSILON, 0.0).otherwise(total)


def money_sum(amount: Column | str) -> Column:
    """Sum non-null amounts, snapping near-zero totals to zero. Return null if there are none."""
    return settled(F.sum(amount))


def round_money(amount: Column | str) -> Column:
    """Round to four decimal places so comparisons don't depend on summation order."""
    return F.round(amount, _MONEY_DECIMALS)


def coalesce_unknown(label: Column | str) -> Column:
    """Replace null grouping labels with 'unknown'."""
    return coalesce(label, lit(UNKNOWN))


def probability_bucket(probability: Column) -> Column:
    """Return the equal-width bucket (0 to 9) for a probability, or null outside [0, 1]."""
    bucket = least(
        floor(probability * NUM_PROBABILITY_BUCKETS), lit(NUM_PROBABILITY_BUCKETS - 1)
    ).cast("int")
    return when(probability.between(0, 1), bucket)


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values."""
    # Hash first so empty strings are counted; the sketch would otherwise skip them.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _SKETCH_PRECISION)


def estimate_union_cardinality(sketch: Column | str) -> Column:
    """Estimate the distinct count of the union of a group's sketches, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketch))
