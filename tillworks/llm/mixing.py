"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, repeated for each allowed epoch, and
split into blocks. Each block position in the output is a seat. Seats are allocated by descending
quotient target / (2k + 1), where k is the number of seats the source already holds. Consecutive
seats form a shard, so every shard has integer quotas, and every prefix of the shards is itself a
Sainte-Laguë apportionment.

Uses only DataFrame operations. Sources are tracked in a DataFrame too, so neither the number of
sources nor the size of any source is limited by a single machine's memory.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.rows import quoted_col, document_key, with_cumulative_offset
from tillworks.llm.text import word_count
from tillworks.operators.ordering import with_prefix_sum
from tillworks.operators.skew import lookup, salted_join
from tillworks.session import get_shuffle_partitions
from tillworks.sources.frames import materialize, create_local_dataframe

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Configuration for mixing sources.

    The token budget is `budget` times the total token count, and each source is capped at
    `max_epochs` times its own token count.

    `weights` maps sources to weights, with missing sources defaulting to 0. If it is a sequence,
    weights are assigned cyclically to the sources, sorted by code point with null last.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 128
    shard_blocks: int = 8192
    seed: int = 42

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_tokens and shard_blocks must be at least 1"
            )


@dataclass(frozen=True)
class MixResult:
    """The tokens selected for a mix, from the coarsest granularity to the finest.

    - `quotas`: the number of `blocks` per `shard` and `source`.
    - `documents`: one row per input row, with its `key`, `id`, `source` and `size`, its source's
      `source_size` and `target`, and the number of tokens `taken` across all epochs.
    - `pieces`: one row per `seat` and overlapping document, with the `shard`, `source`, `id`,
      `epoch`, and the `start` and `length` of the selected token range.
    """

    quotas: DataFrame
    documents: DataFrame
    pieces: DataFrame


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            ((name is None, name), float(weight)) for name, weight in weights.items()
        ]
        schema = (
            f"origin {sources.schema['origin'].dataType.simpleString()}, weight double"
        )
        weights_df = create_local_dataframe(sources.sparkSession, rows, schema)
        return lookup(sources, weights_df, ["origin"]).fillna({"weight": 0.0})
    ranked = with_prefix_sum(
        sources.withColumn("one", lit(1)), "rank", "one", ["origin"]
    )
    weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Add each source's `target`: its weighted share, with any excess over a cap redistributed.

    Uses water-filling. Sources saturate in order of cap / weight. For each source, assuming that
    all earlier ones are capped gives a candidate level in tokens per unit weight. The true level is
    the maximum of these candidates.
    """
    cap = col("source_size") * plan.max_epochs
    weight = col("weight")
    total_tokens, total_weight = sources.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    weighted = sources.filter(weight > 0).withColumns(
        {"cap": cap, "full_at": cap / weight}
    )
    for output_column, value_column in (("capped", "cap"), ("capped_weight", "weight")):
        weighted = with_prefix_sum(
            weighted, output_column, value_column, ["full_at", "origin"]
        )
    remaining = plan.budget * (total_tokens or 0) - col("capped")
    level = weighted.agg(
        F.max(try_divide(remaining, (total_weight or 0) - col("capped_weight")))
    )
    return sources.withColumn("target", least(cap, weight * (level.first()[0] or 0.0)))


def allocate_blocks(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each output position (`seat`) with its `shard` and allocated `origin` and `block`.

    `sources` has one row per source with `origin`, `source_size` and `target`. Tied quotients are
    resolved by ascending origin. A source is limited to its available blocks, the last of which
    may be partial.
    """
    active_sources = sources.filter(col("target") > 0)
    num_sources, total_tokens = active_sources.agg(count("*"), F.sum("target")).first()
    num_blocks = math.floor(round(total_tokens or 0) / plan.block_tokens + 0.5)
    # A source's allocation cannot exceed its proportional share of num_blocks + num_sources.
    max_blocks = ceil(col("target") * (num_blocks + num_sources) / (total_tokens or 1))
    available_blocks = ceil(col("source_size") * plan.max_epochs / plan.block_tokens)
    candidates = _explode_blocks(
        active_sources.select("origin", "target", "source_size"),
        max_blocks,
        available_blocks,
    )
    quotient = col("target") / (2 * col("block") + 1)
    ranked = with_prefix_sum(
        candidates.select(
            "origin", "block", (-quotient).alias("turn"), lit(1).cast("long").alias("n")
        ),
        "seat",
        "n",
        ["turn", "origin"],
    )
    shard = _integer_divide(col("seat"), plan.shard_blocks)
    allocated = ranked.filter(col("seat") < num_blocks)
    return allocated.select("seat", shard.alias("shard"), "origin", "block")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _explode_blocks(
    df: DataFrame, *limits: Column, batch_size: int = 4096
) -> DataFrame:
    """Explode to one row per `block` index below all `limits`, spreading batches across tasks."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    last, first = least(*limits) - 1, col("first")
    batches = df.withColumn(
        "first", explode(sequence(lit(0).cast("long"), last, lit(batch_size)))
    )
    indices = sequence(first, least(first + batch_size - 1, last))
    return batches.repartition(num_partitions, "origin", first).withColumn(
        "block", explode(indices)
    )


def _select_document_chunks(
    docs: DataFrame, allocations: DataFrame, plan: MixPlan
) -> DataFrame:
    """Split documents at block boundaries and return the chunks that fall in allocated blocks."""
    size, doc_start = col("size"), col("begins")
    block_start = col("block") * plan.block_tokens
    chunk_start = greatest(block_start, doc_start)
    offset_in_source = col("place") - col("source_place")
    overlapping_blocks = sequence(
        _integer_divide(doc_start, plan.block_tokens),
        _integer_divide(doc_start + size - 1, plan.block_tokens),
    )
    return (
        docs.filter(size > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(plan.max_epochs - 1))))
        .withColumn("begins", col("epoch") * col("source_size") + offset_in_source)
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(
            {
                "start": chunk_start - doc_start,
                "length": least(block_start + plan.block_tokens, doc_start + size)
                - chunk_start,
            }
        )
        .join(allocations.hint("merge"), ["origin", "block"])
    )


def mix_sources(
    docs: DataFrame,
    plan: MixPlan,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    size: Column | None = None,
) -> MixResult:
    """Select tokens for a mix. `size` gives each document's token count (default: its word count).

    Each source's selected token count is within about one block of its target, and at most one of
    its documents is truncated. The result depends on the rows and the seed, not on partitioning.

    Documents with a null source are grouped as one source. Null or empty text has size 0 and is
    never selected; long text spans multiple blocks. Duplicate rows count as separate documents.
    """
    source = quoted_col(source_column)
    key = document_key(id_column, text_column, source_column)
    token_count = (
        word_count(quoted_col(text_column))
        if size is None
        else zeroifnull(size).cast("long")
    )
    doc_sizes = docs.select(
        key.alias("key"),
        struct(isnull(source).alias("unnamed"), source.alias("source")).alias("origin"),
        token_count.alias("size"),
    ).withColumn("draw", xxhash64(lit(plan.seed), "key"))
    doc_offsets = materialize(
        with_cumulative_offset(doc_sizes, "place", "size", ["origin", "draw"])
    )
    source_totals = doc_offsets.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("source_place")
    )
    sources = _with_targets(
        materialize(_with_weights(source_totals, plan.weights)), plan
    )
    allocations = allocate_blocks(sources, plan)
    enriched_docs = lookup(doc_offsets, sources, ["origin"], "inner")
    chunks = _select_document_chunks(enriched_docs, allocations, plan)
    # (place, size) uniquely identifies a non-empty document, even among duplicate rows.
    selected_tokens = chunks.groupBy("place", "size").agg(
        F.sum("length").alias("taken")
    )
    documents = enriched_docs.join(selected_tokens, ["place", "size"], "left").fillna(
        {"taken": 0}
    )
    metric_columns = ("size", "source_size", "target", "taken")
    return MixResult(
        allocations.groupBy("shard", "origin.source").agg(count("*").alias("blocks")),
        documents.select("key", "key.id", "origin.source", *metric_columns),
        chunks.select(
            "shard", "seat", "origin.source", "key.id", "epoch", "start", "length"
        ),
    )


def resample_documents(
    docs: DataFrame,
    plan: MixPlan,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each document as many times as `mix_sources` selects it, preserving its columns.

    Text is never truncated: a partial selection counts as a copy if it covers at least half of the
    document. Rows with the same id, text and source are treated as interchangeable.
    """
    column_args = {
        "id_column": id_column,
        "text_column": text_column,
        "source_column": source_column,
    }
    num_copies = F.round(col("taken") / col("size")).cast("int")
    selected = mix_sources(docs, plan, **column_args).documents.filter(col("taken") > 0)
    sampled_keys = materialize(
        selected.select(explode(array_repeat("key", num_copies)).alias("key"))
    )
    keyed_docs = docs.select(
        document_key(*column_args.values()).alias("key"), struct("*").alias("row")
    )
    return salted_join(
        sampled_keys, keyed_docs.dropDuplicates(["key"]), ["key"], "inner"
    ).select("row.*")
