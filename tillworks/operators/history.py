"""SCD Type 2 history: convert customer observations into versions with validity periods.

Observations can be heavily skewed towards one customer, even within a single hour. They are
therefore range-partitioned by customer and time into equal-sized partitions (`slice`), and each row
is compared with the previous one in its partition. Only changed rows and the first row of each
partition reach the per-customer window that assigns version numbers.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillworks.functions.times import EPOCH, timestamp_literal
from tillworks.operators.features import filter_customer_lines
from tillworks.operators.skew import lookup
from tillworks.session import get_shuffle_partitions

TRACKED_COLUMNS = ("country",)


def sale_observations(lines: DataFrame) -> DataFrame:
    """Extract the countries observed for each customer at each sale timestamp.

    Conflicts are resolved downstream by the highest invoice ID, then the highest country value.
    """
    observed_at = col("invoice_date")
    precedence = col("invoice_id")
    return filter_customer_lines(lines).select(
        "customer_id",
        observed_at.alias("observed_at"),
        precedence.alias("precedence"),
        *TRACKED_COLUMNS,
    )


def accounts_as_updates(accounts: DataFrame) -> DataFrame:
    """Convert accounts to updates with a null `update_id`, so real updates take priority on ties."""
    return accounts.select(
        "customer_id",
        coalesce("updated_at", timestamp_literal(EPOCH)).alias("updated_at"),
        lit(None).cast("bigint").alias("update_id"),
        *TRACKED_COLUMNS,
    )


def update_observations(updates: DataFrame) -> DataFrame:
    """Convert updates to observations, with the highest `update_id` breaking timestamp ties."""
    observed_at = col("updated_at")
    precedence = col("update_id")
    return updates.select(
        "customer_id",
        observed_at.alias("observed_at"),
        precedence.alias("precedence"),
        *TRACKED_COLUMNS,
    )


def _drop_consecutive_duplicates(
    observations: DataFrame, window: WindowSpec
) -> DataFrame:
    # Struct comparison is null-safe per field, so null is tracked like any other value.
    state = struct("customer_id", *TRACKED_COLUMNS)
    flagged = observations.withColumn(
        "_repeats", lag(state).over(window).eqNullSafe(state)
    )
    return flagged.filter(~col("_repeats")).drop("_repeats")


def get_changes_per_slice(observations: DataFrame) -> DataFrame:
    """Resolve ties by precedence, then keep the first row and each change within every `slice`."""
    key_cols = ["customer_id", "observed_at"]
    # Hash-based deduplication of each invoice's lines leaves few rows to sort.
    partitioned = (
        observations.distinct()
        .repartitionByRange(*key_cols)
        .groupBy(*key_cols)
        .agg(F.max(struct("precedence", *TRACKED_COLUMNS)).alias("winner"))
        .select(*key_cols, *(f"winner.{name}" for name in TRACKED_COLUMNS))
        .withColumn("slice", spark_partition_id())
        .repartitionById(get_shuffle_partitions(observations.sparkSession), "slice")
    )
    return _drop_consecutive_duplicates(
        partitioned, Window.partitionBy("slice").orderBy(*key_cols)
    )


def build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Build one row per version, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    The observation with the highest `precedence` is used at each timestamp. A version starts at
    a customer's first observation and whenever a tracked column changes.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("observed_at")
    return (
        _drop_consecutive_duplicates(
            get_changes_per_slice(observations), customer_window
        )
        .select(
            "customer_id",
            row_number().over(customer_window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("observed_at").alias("valid_from"),
            lead("observed_at").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def earliest_observations(observations: DataFrame) -> DataFrame:
    """Return each customer's earliest observation time, `since`, from which history may change."""
    return observations.groupBy("customer_id").agg(F.min("observed_at").alias("since"))


def rebuild_affected_versions(
    history: DataFrame, observations: DataFrame, earliest: DataFrame
) -> DataFrame:
    """Return all versions for the customers in `earliest`, rebuilding only from `since` onwards.

    Before `since`, the start of each version in `history` replaces its original observations.
    """
    version_starts = history.select(
        "customer_id", col("valid_from").alias("observed_at"), *TRACKED_COLUMNS
    )
    combined = observations.withColumn("is_start", lit(False)).unionByName(
        version_starts.withColumn("is_start", lit(True)), allowMissingColumns=True
    )
    should_keep = col("is_start") == (col("observed_at") < col("since"))
    filtered = lookup(combined, earliest, ["customer_id"], "inner", where=should_keep)
    return build_scd2_versions(filtered.select(*observations.columns))
