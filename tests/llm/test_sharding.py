"""Test that rendezvous hashing respects shard weights and minimises reassignment."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.llm.corpus import to_multiset, table
from tillworks.llm.sharding import assign_shards, rendezvous_shard, write_shards

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *weight_lists) -> list:
    shard_cols = (rendezvous_shard(col("id"), weights) for weights in weight_lists)
    return spark.range(NUM_KEYS).select(*shard_cols).collect()


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 0, 2, 5])
    )
    assert [sizes[n] / NUM_KEYS for n in range(4)] == pytest.approx(
        [1 / 8, 0, 2 / 8, 5 / 8], rel=0.05
    )


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    reassigned = [
        after
        for before, after in collect_shard_assignments(spark, [1] * 8, [1] * 9)
        if before != after
    ]
    assert set(reassigned) == {8}
    assert len(reassigned) == pytest.approx(NUM_KEYS / 9, rel=0.06)


def test_removing_or_reweighting_shard_moves_keys_only_from_or_to_it(spark):
    for before, after_removal, after_reweight in collect_shard_assignments(
        spark, [1, 1, 1], [1, 0, 1], [1, 3, 1]
    ):
        assert (after_removal != before) == (before == 1)
        assert after_reweight in (before, 1)


def test_shard_is_stable_when_key_type_is_widened(spark):
    int_shard, bigint_shard = (
        rendezvous_shard(col("id").cast(t), [1] * 8) for t in ("int", "bigint")
    )
    assert spark.range(100).filter(int_shard != bigint_shard).isEmpty()


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, many_partitions, tmp_path
):
    rows = (
        corpus.make_edge_case_documents()
        + [(None, "hot", "a")] * 100
        + [(n, "", "") for n in range(200)]
    )
    sharded_df = assign_shards(
        table(spark, rows), "doc_id", [1, 2, 1], ties=["text", "source"]
    )
    reversed_df = assign_shards(
        table(spark, rows[::-1]), "doc_id", [1, 2, 1], ties=["text", "source"]
    )
    assert to_multiset(sharded_df) == to_multiset(reversed_df)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in sharded_df.groupBy("shard").count().collect():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "Shard", "slot", "draw"
    )
    corpus.assert_conflicting_columns_preserved(assign_shards(docs, "doc_id", [1, 1]))
    assert (
        assign_shards(table(spark, []), "doc_id", [1]).select("shard", "slot").isEmpty()
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), weights)
