"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast. Each vector is assigned to a leaf, and leaves
are packed into equal-sized shards, so a leaf skewed by duplicates spans multiple shards. Each query
selects leaves in best-bin-first order, then is cogrouped with their shards in bounded-size blocks.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.llm.kmeans_tree import KMeansTree
from tillworks.llm.rows import quoted_col
from tillworks.llm.workers import broadcast, split_batches
from tillworks.operators.ordering import top_n_per_group
from tillworks.operators.skew import lookup
from tillworks.session import get_shuffle_partitions
from tillworks.sources.frames import create_empty_dataframe, materialize

_log = logging.getLogger(__name__)

_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_ROUTED_SCHEMA = (
    "row bigint, id bigint, vector array<double>, "
    "route array<struct<first: bigint, last: bigint, leaves: array<int>>>"
)
_ROUTE_ARROW_TYPE = pa.list_(
    pa.struct({"first": pa.int64(), "last": pa.int64(), "leaves": pa.list_(pa.int32())})
)
_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, leaf int, score double"
_QUERY_BATCH_SIZE = 256
_ROUTE_BATCH_SIZE = 16
_SEARCH_EXPANSION_FACTOR = 1.1


@dataclass(frozen=True)
class TreeSettings:
    """Tree shape and size limits for fitting, calibration and search tasks.

    The tree is fitted on at most `sample_rows` vectors. Recall is measured on at most
    `calibration_queries` queries, against all vectors. Each task compares about `shard_rows`
    vectors with about `block_queries` queries.
    """

    branching: int = 32
    leaf_rows: int = 64
    sample_rows: int = 32_768
    calibration_queries: int = 256
    shard_rows: int = 4096
    block_queries: int = 4096
    seed: int = 42


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Materialize the valid rows, each with a unique `row` identifier, its `id` and `vector`."""
    vector = quoted_col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        quoted_col(id_column).isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return materialize(
        df.filter(is_valid).select(
            monotonically_increasing_id().alias("row"),
            quoted_col(id_column).cast("bigint").alias("id"),
            vector.alias("vector"),
        )
    )


def _resize_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    zeros = array_repeat(lit(0.0), lit(dimensions) - F.size("vector"))
    return df.withColumn("vector", F.slice(concat("vector", zeros), 1, dimensions))


def _sample_by_hash(df: DataFrame, total_rows: int, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows with the lowest hashes, filtering first to limit the shuffle."""
    row_hash = pmod(xxhash64(lit(seed), "id", "vector"), lit(total_rows))
    min_hash = df.agg(F.min(row_hash)).first()[0]
    return df.filter(row_hash < min_hash + size).orderBy(row_hash, "id").limit(size)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("row"), num_buckets)


def _split_shard_range(first: int, last: int) -> list[tuple[int, int]]:
    """Separate a leaf's first and last shards, which may be shared, from those it fully occupies."""
    ranges = sorted({(first, first), (first + 1, last - 1), (last, last)})
    return [(low, high) for low, high in ranges if low <= high]


def _route_query(
    leaves: Iterator[int], layout: list, num_probes: int, candidates_needed: int
) -> list[tuple]:
    """Return (first shard, last shard, leaves to probe) for each shard range a query searches.

    Probes at least `num_probes` leaves, continuing until they contain `candidates_needed` vectors.
    """
    leaves_by_range = defaultdict(list)
    for num_probed, leaf in enumerate(leaves, 1):
        leaf_size, shard_ranges = layout[leaf]
        for shard_range in shard_ranges:
            leaves_by_range[shard_range].append(leaf)
        candidates_needed -= leaf_size
        if num_probed >= num_probes and candidates_needed <= 0:
            break
    return [(*bounds, leaf_ids) for bounds, leaf_ids in leaves_by_range.items()]


def _top_k_in_shard(
    probes: pa.Table, shard: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` hits among the shard's vectors in the leaves it probes."""
    shard = shard.sort_by("leaf")
    vectors = _to_matrix(shard["vector"])
    ids = shard["id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for batch in probes.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        queries, query_ids = _to_matrix(batch["vector"]), batch["id"].to_numpy()
        parent_indices = batch["leaves"].value_parent_indices().to_numpy()
        probed_leaves = batch["leaves"].flatten().to_numpy()
        approx_scores = np.full((len(queries), len(ids)), -np.inf)
        for leaf in np.unique(probed_leaves):
            query_rows = parent_indices[probed_leaves == leaf]
            start, end = np.searchsorted(leaves, [leaf, leaf + 1])
            approx_scores[query_rows, start:end] = (
                queries[query_rows] @ vectors[start:end].T
            )
        approx_scores[query_ids[:, None] == ids] = -np.inf

        # Matrix multiplication may round the scores of identical vectors differently. Rescore all
        # candidates near or above the cutoff, one dimension at a time, before breaking ties.
        effective_k = min(k, len(ids))
        tolerance = 1e-9 * max_norm * np.linalg.norm(queries, axis=1)
        cutoff = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_idx, vector_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = sum(
            left[query_idx] * right[vector_idx]
            for left, right in zip(queries.T, vectors.T)
        )
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield pa.record_batch(
            {
                "query": batch["row"].take(query_idx[top_k]),
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": ids[vector_idx[top_k]],
                "leaf": leaves[vector_idx[top_k]],
                "score": scores[top_k],
            }
        )


class TreeIndex:
    """An index that assigns every valid vector in a DataFrame to a leaf of a k-means tree.

    A row is excluded, both as a candidate and as a query, if its integer id is null or its vector
    is null, empty, all zeros, or has a null or non-finite component. Short vectors are zero-padded.
    Duplicate rows count as separate candidates and separate queries. Other columns are ignored.
    """

    def __init__(
        self,
        df: DataFrame,
        settings: TreeSettings = TreeSettings(),
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ):
        self._settings = settings
        self._columns = (id_column, vector_column)
        valid_vectors = _select_valid_vectors(df, *self._columns)
        self.size, dimensions = valid_vectors.agg(
            count("*"), F.max(F.size("vector"))
        ).first()
        if self.size:
            self._build(_resize_vectors(valid_vectors, dimensions))

    def _build(self, vectors: DataFrame) -> None:
        spark = vectors.sparkSession
        settings = self._settings
        sample = _sample_by_hash(
            vectors, self.size, settings.sample_rows, settings.seed
        ).toArrow()
        tree_args = (settings.branching, settings.leaf_rows, settings.seed)
        self.tree = KMeansTree(_to_matrix(sample["vector"]), self.size, *tree_args)
        tree = self._shared_tree = broadcast(spark, self.tree)

        @arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_to_matrix(batch)))

        assigned = materialize(vectors.withColumn("leaf", assign_leaf("vector")))
        self._most_of_one_id = (
            assigned.groupBy("id").count().agg(F.max("count")).first()[0]
        )
        leaf_counts = assigned.groupBy("leaf").count().toArrow()
        sizes = np.zeros(self.tree.leaves, np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        # Leaves occupy consecutive offset ranges, and each vector hashes to an offset in its leaf.
        # Shards are equal-width ranges of these offsets.
        starts = np.cumsum(sizes) - sizes
        shard_size = ceil(self.size / ceil(self.size / settings.shard_rows))
        extents = np.c_[sizes, starts // shard_size, (starts + sizes - 1) // shard_size]
        leaf_shards = [
            (size, _split_shard_range(*bounds) if size else [])
            for size, *bounds in extents.tolist()
        ]
        self._leaves = spark.sparkContext.broadcast(leaf_shards)
        layout = leaf_counts.append_column(
            "start", pa.array(starts).take(leaf_counts["leaf"])
        )
        offset = col("start") + _hash_bucket(col("count"))
        self._sharded = assigned.join(
            F.broadcast(spark.createDataFrame(layout)), "leaf"
        ).select(
            "id",
            "vector",
            "leaf",
            call_function("div", offset, lit(shard_size)).alias("shard"),
        )

    def _probes(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return one row per query and target shard, with the `leaves` to probe in that shard."""
        tree = self._shared_tree
        layout = self._leaves
        min_candidates = k + self._most_of_one_id

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _ROUTE_BATCH_SIZE):
                leaf_orders = tree.value.best_leaves_of_each(
                    _to_matrix(batch["vector"]), num_probes
                )
                routes = (
                    _route_query(order, layout.value, num_probes, min_candidates)
                    for order in leaf_orders
                )
                arrays = [
                    pa.array([query_route], _ROUTE_ARROW_TYPE) for query_route in routes
                ]
                yield batch.append_column("route", pa.concat_arrays(arrays))

        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "row"
        )
        routed = repartitioned.mapInArrow(route_batches, _ROUTED_SCHEMA).select(
            *queries.columns, inline("route")
        )
        shard = explode(sequence("first", "last")).alias("shard")
        return materialize(routed.select(*queries.columns, shard, "leaves"))

    def _nearest(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return each query's top `k` hits in its first `num_probes` leaves, ranked in `place`."""
        probes = self._probes(queries, k, num_probes)
        num_blocks = F.ceil(count("*") / self._settings.block_queries).alias("blocks")
        block_counts = materialize(probes.groupBy("shard").agg(num_blocks))
        query_blocks = lookup(probes, block_counts, ["shard"]).select(
            *probes.columns, _hash_bucket(col("blocks")).alias("block")
        )
        block_ids = explode(sequence(lit(0).cast("bigint"), col("blocks") - 1))
        replicated_shards = lookup(
            self._sharded, block_counts, ["shard"], "inner"
        ).select(*self._sharded.columns, block_ids.alias("block"))
        empty_hits = create_empty_dataframe(
            queries.sparkSession, _HITS_SCHEMA
        ).toArrow()

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not (block.num_rows and shard.num_rows):
                return empty_hits
            return pa.Table.from_batches(_top_k_in_shard(block, shard, k))

        cogrouped = query_blocks.groupBy("shard", "block").cogroup(
            replicated_shards.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(search_shard, _HITS_SCHEMA)
        return top_n_per_group(hits, ["query"], [desc("score"), "vec_id"], k)

    def _calibrated_visits(self, sample: DataFrame, k: int, recall: float) -> int:
        """Increase the probe count until sample recall minus two standard errors meets `recall`."""
        exact_hits = self._nearest(sample, k, self.tree.leaves)
        ground_truth = exact_hits.groupBy(col("query").alias("row")).agg(
            collect_list("leaf").alias("held")
        )
        labelled_queries = (
            sample.join(ground_truth, "row").select("vector", "held").toArrow()
        )
        leaf_ranks = []
        for batch in split_batches(labelled_queries.to_batches(), _ROUTE_BATCH_SIZE):
            leaf_orders = self.tree.best_leaves_of_each(
                _to_matrix(batch["vector"]), self.tree.leaves
            )
            for order, true_leaves in zip(leaf_orders, batch["held"].to_pylist()):
                leaf_ranks.append(np.argsort(list(order))[true_leaves])
        num_probes = 1
        while leaf_ranks:
            recalls = np.array([np.mean(ranks < num_probes) for ranks in leaf_ranks])
            if recalls.mean() - 2 * recalls.std() / np.sqrt(len(leaf_ranks)) >= recall:
                _log.info(
                    "recall %.3f at %d/%d leaves",
                    recalls.mean(),
                    num_probes,
                    self.tree.leaves,
                )
                break
            num_probes = min(
                ceil(num_probes * _SEARCH_EXPANSION_FACTOR), self.tree.leaves
            )
        return num_probes

    def search(self, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The output columns are `query_id`, `rank` (one-based), `vec_id` and `score`. The score is
        the double-precision inner product, with ties broken by ascending id. Rows with the query's
        own id are excluded. A `recall` of 1 probes every leaf. If the probed leaves contain too few
        candidates, more are probed, so a query gets fewer than `k` results only if no more exist.
        """
        valid_queries = _select_valid_vectors(queries, *self._columns)
        if not (self.size and (num_queries := valid_queries.count())):
            return create_empty_dataframe(queries.sparkSession, _NEIGHBOURS_SCHEMA)
        valid_queries = _resize_vectors(valid_queries, self.tree.dimensions)
        settings = self._settings
        num_probes = self.tree.leaves
        if recall < 1:
            sample = _sample_by_hash(
                valid_queries, num_queries, settings.calibration_queries, settings.seed
            )
            num_probes = self._calibrated_visits(materialize(sample), k, recall)
        hits = self._nearest(valid_queries, k, num_probes)
        return hits.select("query_id", col("place").alias("rank"), "vec_id", "score")
