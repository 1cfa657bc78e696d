"""Data quality rules. A report evaluates all rules in a single pass over the data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillworks.functions.text import decimal_number, whole_number

# Minimum pass rates for the two rules that tolerate failures: ledger adjustments have negative
# prices, and guests have no customer ID.
MIN_PRICE_PASS_RATE = 0.999
MIN_CUSTOMER_PASS_RATE = 0.7


@dataclass(frozen=True, eq=False)
class QualityRule:
    """A rule that succeeds if the pass rate among evaluated rows is at least `mostly`."""

    name: str
    expected: Column
    evaluated: Column
    mostly: float = 1.0


def not_null(name: str, column: str, mostly: float = 1.0) -> QualityRule:
    """Expect column values to be non-null."""
    return QualityRule(name, col(column).isNotNull(), lit(True), mostly)


def expect_integer(name: str, column: str, mostly: float = 1.0) -> QualityRule:
    """Expect strings that parse as 64-bit integers. Nulls fail."""
    return QualityRule(
        name, whole_number(col(column), "bigint").isNotNull(), lit(True), mostly
    )


def expect_in_range(
    name: str,
    column: str,
    low: float,
    high: float | None = None,
    mostly: float = 1.0,
    is_text: bool = False,
) -> QualityRule:
    """Expect numbers within inclusive bounds. Nulls are skipped; unparseable strings fail."""
    value = decimal_number(col(column)) if is_text else col(column)
    in_range = value >= low if high is None else value.between(low, high)
    return QualityRule(name, in_range, col(column).isNotNull(), mostly)


def landing_rules() -> list[QualityRule]:
    """Return the rules that a landing file must pass before it is loaded."""
    return [
        not_null("invoice_present", "invoice"),
        not_null("stockcode_present", "stockcode"),
        expect_integer("quantity_whole", "quantity"),
        expect_in_range(
            "price_not_negative",
            "price",
            low=0,
            mostly=MIN_PRICE_PASS_RATE,
            is_text=True,
        ),
        not_null("customer_present", "customer_id", MIN_CUSTOMER_PASS_RATE),
    ]


def silver_rules() -> list[QualityRule]:
    """Return the rules for typed invoice lines in a silver load."""
    return [
        not_null("product_present", "product_id"),
        not_null("quantity_present", "quantity"),
        not_null("date_present", "invoice_date"),
        expect_in_range(
            "price_not_negative", "price", low=0, mostly=MIN_PRICE_PASS_RATE
        ),
        not_null("customer_present", "customer_id", MIN_CUSTOMER_PASS_RATE),
    ]


def quality_report(
    df: DataFrame,
    rules: Sequence[QualityRule],
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Report `evaluated`, `unexpected`, `success` and `all_passed` for each group and rule.

    `groups` has the `by` columns and lists groups to report even if they have no rows in `df`.
    """
    df = df.withColumn("_is_row", lit(True))
    if groups is not None:
        df = df.unionByName(groups, allowMissingColumns=True)

    def evaluate_rule(rule: QualityRule) -> Column:
        is_evaluated = col("_is_row") & rule.evaluated
        evaluated_count = count_if(is_evaluated)
        passed_count = count_if(is_evaluated & rule.expected)
        # Use integer arithmetic so that a pass rate exactly at the threshold succeeds.
        threshold = Fraction(rule.mostly).limit_denominator(100_000)
        return struct(
            lit(rule.name).alias("rule"),
            evaluated_count.alias("evaluated"),
            (evaluated_count - passed_count).alias("unexpected"),
            (
                passed_count * threshold.denominator
                >= evaluated_count * threshold.numerator
            ).alias("success"),
        )

    results = df.groupBy(*by).agg(array(*map(evaluate_rule, rules)).alias("outcomes"))
    all_passed = array_min("outcomes.success").alias("all_passed")
    return results.select(*by, inline("outcomes"), all_passed)


def _value_counts(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values of several single-column DataFrames in one shuffle."""
    tagged_dfs = [
        df.select(
            lit(name).alias("checked_column"), df[0].cast("string").alias("value")
        )
        for name, df in column_dfs.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs).groupBy("checked_column", "value").count()
    )


def find_duplicate_values(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate non-null values in each named single-column DataFrame."""
    return (
        _value_counts(column_dfs)
        .filter(col("value").isNotNull() & (col("count") > 1))
        .toDF("checked_column", "key_value", "occurrences")
    )


def run_key_tests(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Run 'not_null' and 'unique' tests on each named single-column DataFrame, even if empty.

    `failures` counts null rows for 'not_null' and distinct duplicated values for 'unique'.
    """
    counts = _value_counts(column_dfs)
    column_names = explode(lit(list(column_dfs)))
    placeholders = counts.sparkSession.range(1).select(column_names, lit(None), lit(0))
    value, count = col("value"), col("count")
    totals = (
        counts.union(placeholders)
        .groupBy("checked_column")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("not_null"),
            count_if(value.isNotNull() & (count > 1)).alias("unique"),
        )
    )
    results = totals.unpivot(["checked_column", "row_count"], None, "test", "failures")
    passed = (col("failures") == 0).alias("passed")
    return results.select("checked_column", "test", "row_count", "failures", passed)
