"""Sharding by weighted rendezvous hashing.

Each shard gets a score from a hash of the record's key, and the lowest score wins. A shard's score
is independent of the other shards, so adding a shard or raising its weight only moves records into
it, and retiring a shard only moves its own records.

Uses only DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tillworks.llm.rows import quoted_col, unpack_struct
from tillworks.llm.text import let
from tillworks.operators.ordering import with_prefix_sum
from tillworks.sources.frames import materialized

_UNIFORM_HASH_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's shard as an index into `weights`. Shards get keys in proportion to weight.

    A weight of 0 retires a shard without renumbering the others. Keys are hashed as strings, so
    widening their type moves no records. All null keys share a shard. Ties go to the first shard.
    """
    if not weights or min(weights) < 0 or not any(weights):
        raise ValueError("shards need weights that are not negative and not all zero")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            bits = shiftrightunsigned(
                xxhash64(key_hash, shard), 64 - _UNIFORM_HASH_BITS
            )
            return try_divide(-log((bits + 0.5) / 2.0**_UNIFORM_HASH_BITS), weight)

        shard_scores = transform(
            lit([float(weight) for weight in weights]), score_shard
        )
        return let(
            shard_scores, lambda scores: array_position(scores, array_min(scores)) - 1
        )

    return let(xxhash64(key.cast("string")), select_shard).cast("int")


def assign_shards(
    df: DataFrame, key_column: str, weights: Sequence[float], ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, which shuffles each shard deterministically. They are numbered
    over range partitions, so no task holds a whole shard.

    Rows with the same key, including null, share a shard and get consecutive slots, ordered by the
    `ties` columns. No other column is inspected, so the text may be null, empty or long.
    """
    key = quoted_col(key_column)
    tiebreakers = (
        quoted_col(name).alias(f"by_{n}") for n, name in enumerate([key_column, *ties])
    )
    sharded = df.select(
        rendezvous_shard(key, weights).alias("shard"),
        xxhash64(key.cast("string")).alias("draw"),
        struct(*tiebreakers).alias("ties"),
        monotonically_increasing_id().alias("number"),
        lit(1).cast("bigint").alias("one"),
        struct("*").alias("row"),
    )
    with materialized(sharded) as materialized_df:
        shard_sizes = dict(materialized_df.groupBy("shard").count().collect())
        numbered = with_prefix_sum(
            materialized_df, "place", "one", ["shard", "draw", "ties", "number"]
        )
    shard_offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(len(weights))), initial=0
    )
    slot = col("place") - lit(list(shard_offsets))[col("shard")]
    return unpack_struct(numbered, "row", {"shard": col("shard"), "slot": slot})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard, with file names sorting in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
