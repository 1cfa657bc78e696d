"""Near-duplicate document detection using SimHash and deletion-variant signatures.

Two fingerprints that differ in at most k bits, split into k // 2 + 1 segments, have a segment that
differs in at most one bit. With that bit deleted the segment is the same in both, so indexing every
segment with each of its bits as a wildcard lets an equi-join find them.
"""

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from tillworks.functions.columns import unique_column_name
from tillworks.llm.rows import quoted_col, document_key, join_document_results
from tillworks.llm.text import encode_utf8
from tillworks.operators.graph import connected_components
from tillworks.operators.skew import lookup
from tillworks.session import get_shuffle_partitions
from tillworks.sources.frames import materialize

_FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 2**16 - 1
_FINGERPRINTS_PER_TASK = 8192


@dataclass(frozen=True)
class SimHash:
    """SimHash over `shingle_words`-word shingles, matching within Hamming distance `max_distance`.

    Signatures with more than `max_bucket` fingerprints skip the self-join and use another exact
    method, so this limit affects the query plan but never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 64

    def __post_init__(self):
        if not 0 <= self.max_distance <= 4:
            raise ValueError("max_distance must be from 0 to 4 bits")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

        Only ASCII letters are lowercased. Text shorter than a shingle counts as one shingle, and
        text without words has fingerprint 0.
        """
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
        )
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "big", signed=True
        )

    def fingerprint_of(self, text: Column) -> Column:
        """Compute the `fingerprint` of a text column as a bigint."""

        @arrow_udf("bigint")
        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.fingerprint(value.as_py()) for value in texts], pa.int64()
            )

        return fingerprint_batch(encode_utf8(text))

    @property
    def segments(self) -> list[range]:
        """The bit positions of each segment."""
        count = self.max_distance // 2 + 1
        return [
            range(_FINGERPRINT_BITS * n // count, _FINGERPRINT_BITS * (n + 1) // count)
            for n in range(count)
        ]


def _bit_masks(bit_sets: list) -> Column:
    """Build an array of bigint masks, one per set of bit positions."""
    unsigned = np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)
    return split(lit(",".join(map(str, unsigned.view(np.int64)))), ",").cast(
        "array<bigint>"
    )


def _segment_values(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Explode each fingerprint into one row per `segment`, with its masked `value`."""
    exploded = fingerprints.select(
        "*", posexplode(_bit_masks(simhash.segments)).alias("segment", "mask")
    )
    value = col("fingerprint").bitwiseAND(col("mask")).alias("value")
    return exploded.select("segment", value, "fingerprint")


def _shared_signatures(
    values: DataFrame, simhash: SimHash, num_partitions: int
) -> DataFrame:
    """Collect each segment value's `signatures` shared by several fingerprints, with their `count`.

    A signature is a `wildcard` bit plus a `variant`, the remaining bits of its segment. Values that
    share one agree on the half of the segment without the wildcard. Each value is therefore
    shuffled once per half, and its many signatures are generated and counted within the partition.
    """
    halves = [np.array_split(segment, 2) for segment in simhash.segments]
    wildcards = lit([[half.tolist() for half in pair] for pair in halves])
    other_half_masks = array(
        *(_bit_masks([high.tolist(), low.tolist()]) for low, high in halves)
    )
    segment = col("segment")
    half = col("half")
    value = col("value")
    return (
        values.groupBy(segment, value)
        .count()
        .withColumn("half", explode(lit([0, 1])))
        .withColumn("other_half", value.bitwiseAND(other_half_masks[segment][half]))
        .repartition(num_partitions, segment, half, "other_half")
        .withColumn("wildcard", explode(wildcards[segment][half]))
        .withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
        .groupBy(segment, half, "other_half", "wildcard", "variant")
        # At most two values share a signature: one with the wildcard bit set and one without.
        .agg(
            F.sum("count").alias("count"),
            array(F.min(value), F.max(value)).alias("values"),
        )
        .filter(col("count") > 1)
        .withColumn("value", explode(array_distinct("values")))
        .groupBy(segment, value)
        .agg(collect_list(struct("wildcard", "variant", "count")).alias("signatures"))
    )


def _signature_join_edges(variants: DataFrame, simhash: SimHash) -> DataFrame:
    """Self-join on signature and return the pairs within `max_distance`."""
    high, low = (
        variants.withColumnRenamed("fingerprint", name) for name in ("high", "low")
    )
    diff_bits = col("high").bitwiseXOR(col("low"))
    # Fingerprints with an identical segment match on all of its wildcards, so keep only the first.
    is_segment_start = col("wildcard").isin(
        [segment[0] for segment in simhash.segments]
    )
    return (
        high.join(low.hint("merge"), ["wildcard", "variant"])
        .filter(
            (col("high") > col("low")) & (bit_count(diff_bits) <= simhash.max_distance)
        )
        .filter(is_segment_start | (getbit(diff_bits, col("wildcard")) == 1))
        .select("high", "low")
    )


def _midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that give the same components as all matching pairs, without enumerating them.

    Two fingerprints match if and only if they share a midpoint. Each emits the values within half
    the distance, and those emitting the same value link to the smallest one in its inner radius.
    Group size is bounded by the values emitted per fingerprint: 65 for a distance of 2.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = _bit_masks(
        [
            bits
            for count in range(outer_radius + 1)
            for bits in combinations(range(_FINGERPRINT_BITS), count)
        ]
    )
    fingerprint = col("fingerprint")
    flip_mask = col("flip")
    min_neighbour = F.min(when(bit_count(flip_mask) <= inner_radius, fingerprint))
    return (
        fingerprints.select(fingerprint, explode(flip_masks).alias("flip"))
        .select(
            fingerprint.alias("high"),
            min_neighbour.over(
                Window.partitionBy(fingerprint.bitwiseXOR(flip_mask))
            ).alias("low"),
        )
        .filter(col("high") != col("low"))
        .select(
            greatest("high", "low").alias("high"), least("high", "low").alias("low")
        )
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Build (`high`, `low`) edges from a materialized DataFrame of distinct `fingerprint` values.

    Every edge is a pair within `max_distance`, and every such pair is connected by a path.
    """
    # A fingerprint is a few bytes on disk but expands to 64 rows, so file size understates the work.
    num_partitions = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        fingerprints.count() // _FINGERPRINTS_PER_TASK,
    )
    values = _segment_values(
        fingerprints.repartition(num_partitions, "fingerprint"), simhash
    )
    shared = materialize(_shared_signatures(values, simhash, num_partitions))
    matched = lookup(values, shared, ["segment", "value"], "inner")
    candidates = materialize(matched.select(inline("signatures"), "fingerprint"))
    is_hot_bucket = col("count") > simhash.max_bucket
    hot_fingerprints = candidates.filter(is_hot_bucket).select("fingerprint").distinct()
    join_edges = _signature_join_edges(
        candidates.filter(~is_hot_bucket).drop("count"), simhash
    )
    return join_edges.union(
        _midpoint_edges(hot_fingerprints, simhash.max_distance)
    ).distinct()


def _group_near_duplicates(
    docs: DataFrame, key: Column, text: Column, simhash: SimHash
) -> DataFrame:
    """Return each distinct `key` with its `fingerprint` and its group's minimum key as `first`."""
    doc_fingerprints = materialize(
        docs.select(
            key.alias("key"), simhash.fingerprint_of(text).alias("fingerprint")
        ).distinct()
    )
    # Deduplicate fingerprints so that copies of a text contribute only one row to the search.
    fingerprints = materialize(doc_fingerprints.select("fingerprint").distinct())
    components = connected_components(
        build_fingerprint_edges(fingerprints, simhash)
    ).toDF("fingerprint", "root")
    doc_components = materialize(
        lookup(doc_fingerprints, components, ["fingerprint"]).withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = materialize(
        doc_components.groupBy("root")
        .agg(F.min("key").alias("first"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return lookup(doc_components, representatives, ["root"]).select(
        "key", "fingerprint", coalesce("first", "key").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a bigint `fingerprint` and `component_id`, the minimum id in the connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are
    shingled in full. A bit set in exactly half of the shingles is 0. Duplicate rows get the same
    result. `component_id` is null only if every id in the component is null.
    """
    key = document_key(id_column, text_column)

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "fingerprint": result["fingerprint"],
            "component_id": result["first"]["id"],
        }

    return join_document_results(
        docs,
        key,
        _group_near_duplicates(docs, key, quoted_col(text_column), simhash),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each of the `near_duplicate_groups`.

    Null ids sort last. If that row has duplicates with the same id and text, any one is kept.
    """
    key = document_key(id_column, text_column)
    key_column = unique_column_name(docs, "key")
    groups = _group_near_duplicates(docs, key, quoted_col(text_column), simhash)
    representatives = groups.filter(col("key") == col("first")).select(
        col("key").alias(key_column)
    )
    deduplicated = docs.withColumn(key_column, key).dropDuplicates([key_column])
    return deduplicated.join(representatives, key_column).drop(key_column)
