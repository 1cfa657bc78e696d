"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, least, struct, when

from tillworks.operators.skew import with_group_aggregate
from tillworks.sources.frames import Step


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    high, low = col("high"), col("low")
    bidirectional = array(
        struct(high.alias("node"), low.alias("other")),
        struct(low.alias("node"), high.alias("other")),
    )
    min_node = F.min(least("node", "other")).alias("least")
    return (
        with_group_aggregate(
            edges.select(inline(bidirectional)), "node", min_node, spread_by="other"
        )
        .filter(col("other") > col("node"))
        .select(
            col("other").alias("high"),
            col("least").alias("low"),
            (col("least") != col("node")).alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    is_min = col("low") == col("least")
    return with_group_aggregate(
        edges, "high", F.min("low").alias("least"), spread_by="low"
    ).select(
        when(is_min, col("high")).otherwise(col("low")).alias("high"),
        col("least").alias("low"),
        (col("moved") | ~is_min).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) until each points to the smallest node in its component.

    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never increases, and the number of
    iterations is logarithmic in the length of the longest path.
    """
    step = Step(edges)
    while True:
        previous_step = step
        step = Step(
            _small_star(_large_star(previous_step.rows))
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        previous_step.free()
        if step.rows.filter("moved").isEmpty():
            return step.rows.drop("moved")
