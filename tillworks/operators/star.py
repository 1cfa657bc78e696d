"""The gold star schema: customer and product dimensions, the order fact and the monthly mart.

Surrogate keys are built by concatenating the natural keys, so they are collision-free and stable
across rebuilds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.measures import line_revenue, coalesce_unknown
from tillworks.functions.times import EPOCH, truncate_to_month, timestamp_literal
from tillworks.operators.features import filter_customer_lines
from tillworks.operators.ordering import with_prefix_max
from tillworks.operators.quality import QualityRule, quality_report
from tillworks.operators.sales import filter_dated_lines, line_totals
from tillworks.operators.skew import (
    MAX_HOT_KEYS,
    lookup,
    sized_join,
    estimate_join_sizing,
)
from tillworks.sources.frames import materialize

_PRODUCT_LINE_COLUMNS = (
    "product_id",
    "invoice_date",
    "invoice_id",
    "description",
    "price",
)


def _customer_key() -> Column:
    valid_from = col("valid_from").cast("string")
    return concat(lit("C:"), "customer_id", lit("@"), valid_from).alias("customer_key")


def _product_key() -> Column:
    return concat(lit("P:"), "product_id").alias("product_key")


def _is_valid_at(as_of: Column) -> Column:
    return (as_of >= col("valid_from")) & (
        col("valid_to").isNull() | (as_of < col("valid_to"))
    )


def build_customer_dimension(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per customer and country version."""
    return versions.select(_customer_key(), "*")


def select_product_source_lines(lines: DataFrame) -> DataFrame:
    """Select the subset of lines that determines the result of `build_product_dimension`.

    Keeps each product's lines at its first sale, last sale and latest non-null description and
    price. These timestamps come from a hash aggregation, so only the selected lines need to be
    sorted along with their descriptions.
    """
    sold_at = col("invoice_date")
    sales = lines.filter(col("product_id").isNotNull()).select(*_PRODUCT_LINE_COLUMNS)
    latest_times = (
        F.max(when(col(name).isNotNull(), sold_at)) for name in ("description", "price")
    )
    source_times = array(F.min(sold_at), F.max(sold_at), *latest_times).alias("times")
    joined = lookup(
        sales,
        materialize(sales.groupBy("product_id").agg(source_times)),
        ["product_id"],
    )
    is_source_line = greatest(*(sold_at.eqNullSafe(col("times")[i]) for i in range(4)))
    return joined.filter(is_source_line).select(*_PRODUCT_LINE_COLUMNS)


def build_product_dimension(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one row per sold product: latest description and price, category, first and last sale."""

    def latest_non_null(column: str) -> Column:
        sort_key = when(
            col(column).isNotNull(), struct("invoice_date", "invoice_id", column)
        )
        return F.max(sort_key)[column].alias(column)

    products = (
        lines.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            latest_non_null("description"),
            latest_non_null("price"),
            F.min("invoice_date").alias("first_sale"),
            F.max("invoice_date").alias("last_sale"),
        )
    )
    return products.join(
        catalog.select("product_id", "category"), "product_id", "left"
    ).select(
        _product_key(),
        "product_id",
        "description",
        "price",
        "category",
        "first_sale",
        "last_sale",
    )


def _versions_as_of_sales(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each distinct sale `instant` to the latest version starting at or before it."""
    version = struct(*versions.columns).alias("version")
    version_starts = versions.select(
        "customer_id", col("valid_from").alias("instant"), version
    )
    timeline = version_starts.unionByName(sales.distinct(), allowMissingColumns=True)
    timeline = timeline.withColumn("is_sale", isnull("version"))
    return (
        with_prefix_max(
            timeline, "last", "version", ["customer_id", "instant", "is_sale"]
        )
        .filter(col("is_sale") & (col("last.customer_id") == col("customer_id")))
        .select("last.*", "instant")
    )


def build_order_fact(
    lines: DataFrame, customers: DataFrame, max_versions: int = 512
) -> DataFrame:
    """Build the order fact, keying each line to its product and point-in-time customer version.

    `customers` is the stored dimension. Customers with up to `max_versions` versions are matched
    by comparing each line with every version. Those with more are matched on the sale timestamp
    instead, in the same join. Guest and undated lines get no version.
    """
    line_columns = [
        "invoice_id",
        "product_id",
        "customer_id",
        "invoice_date",
        "quantity",
        "price",
    ]
    versions = customers.select(
        "customer_id", "valid_from", "valid_to", "country", "customer_key"
    )
    sales = lines.select(*line_columns)
    join_keys = ["customer_id"]
    sold_at = col("invoice_date")

    customer_hash = xxhash64("customer_id")
    hot_customers = customers.filter(
        col("is_current") & (col("version_no") > max_versions)
    )
    if (
        hot_hashes := hot_customers.orderBy(desc("version_no"))
        .select(customer_hash)
        .take(MAX_HOT_KEYS)
    ):
        is_hot = customer_hash.isin([value for (value,) in hot_hashes])
        sentinel_time = timestamp_literal(EPOCH)
        sales = sales.withColumn(
            "instant", when(is_hot, sold_at).otherwise(sentinel_time)
        )
        join_keys.append("instant")
        sale_times = filter_customer_lines(sales).filter(is_hot).select(*join_keys)
        as_of_versions = materialize(
            _versions_as_of_sales(sale_times, versions.filter(is_hot))
        )
        versions = (
            versions.filter(~is_hot)
            .withColumn("instant", sentinel_time)
            .union(as_of_versions)
        )

    # The write sorts each task's rows by month, so repartition large inputs even when the customer
    # dimension is small enough to broadcast.
    sizing = estimate_join_sizing(sales, join_keys)
    is_valid = _is_valid_at(sold_at)
    is_large_input = sizing.tasks > lines.sparkSession.sparkContext.defaultParallelism
    join_fn = sized_join if is_large_input else lookup
    joined = join_fn(
        sales,
        versions,
        join_keys,
        "left",
        is_valid,
        spread_by="invoice_id",
        sizing=sizing,
    )
    return joined.select(
        *line_columns,
        line_revenue().alias("revenue"),
        col("valid_from").alias("version_from"),
        col("country").alias("version_country"),
        "customer_key",
        _product_key(),
        truncate_to_month(sold_at).alias("sale_month"),
    )


def with_dimensions(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the stored fact to the product and customer dimensions on their surrogate keys."""
    with_products = lookup(fact, products, ["product_key"])
    return lookup(
        with_products,
        customers,
        ["customer_key"],
        source=fact,
        spread_by="invoice_date",
    )


def monthly_mart(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate dated sales by month, product category and the customer's current country."""
    categories = products.select("product_id", "category")
    current_countries = customers.filter("is_current").select("customer_id", "country")
    dated_lines = filter_dated_lines(fact).withColumn(
        "sale_month", truncate_to_month("invoice_date")
    )
    with_category = lookup(dated_lines, categories, ["product_id"])
    enriched = lookup(
        with_category,
        current_countries,
        ["customer_id"],
        source=fact,
        spread_by="invoice_id",
    )
    group_columns = {
        "category": coalesce_unknown("category"),
        "home_country": coalesce_unknown("country"),
    }
    return line_totals(
        enriched.withColumns(group_columns), ["sale_month", *group_columns]
    )


def integrity_report(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return a quality report on referential integrity between the stored fact and dimensions."""
    versions = customers.select("customer_key", "valid_from", "valid_to")
    product_keys = products.select("product_key", lit(True).alias("is_listed"))
    sold_at = col("invoice_date")
    needs_version = col("needs_version")
    # With flags instead of IDs, an invoice's lines are alike and compress to about the size of one.
    required_flags = {
        "needs_product": col("product_id").isNotNull(),
        "needs_version": col("customer_id").isNotNull() & sold_at.isNotNull(),
    }
    joined = with_dimensions(fact.withColumns(required_flags), versions, product_keys)
    fact_rules = [
        QualityRule("product_exists", col("is_listed"), col("needs_product")),
        QualityRule("version_exists", col("valid_from").isNotNull(), needs_version),
        QualityRule("version_covers_sale", _is_valid_at(sold_at), needs_version),
    ]
    current_counts = customers.groupBy("customer_id").agg(
        count_if("is_current").alias("versions")
    )
    one_current_rule = QualityRule(
        "one_current_version", col("versions") == 1, lit(True)
    )
    report = quality_report(joined, fact_rules).union(
        quality_report(current_counts, [one_current_rule])
    )
    return report.drop("all_passed")
