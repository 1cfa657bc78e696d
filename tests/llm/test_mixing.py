"""Tests for source mixing against iterative reference implementations of targets and quotas."""

import random
from collections import Counter
from dataclasses import replace
from itertools import cycle
from math import ceil, floor

import pytest

from tests.llm import corpus, plain
from tests.llm.corpus import to_multiset, generate_text, table, words
from tillworks.llm.mixing import MixPlan, mix_sources, resample_documents

PLAN = MixPlan(
    weights=(5, 2, 1), budget=1.5, max_epochs=2, block_tokens=50, shard_blocks=40
)


def expected_block_allocations(sizes: dict, targets: dict, plan: MixPlan) -> list:
    max_blocks = {
        name: ceil(plan.max_epochs * size / plan.block_tokens)
        for name, size in sizes.items()
    }
    block_counts, allocations = Counter(), []
    for _ in range(floor(sum(targets.values()) / plan.block_tokens + 0.5)):
        eligible_sources = [
            name for name in sizes if block_counts[name] < max_blocks[name]
        ]
        allocations.append(
            max(
                eligible_sources,
                key=lambda name: targets[name] / (2 * block_counts[name] + 1),
            )
        )
        block_counts[allocations[-1]] += 1
    return allocations


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    sources = ["a"] * 3 + ["Z", "b", "d", "e", None]
    regular_rows = [
        (n, generate_text(n, rng.randint(1, 300)), rng.choice(sources))
        for n in range(100, 500)
    ]
    return corpus.make_edge_case_documents() + regular_rows + [(99, "", "wordless")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(table(spark, rows), PLAN)


def test_each_source_is_within_one_block_of_target(mix, rows):
    sizes = plain.source_sizes(rows)
    targets = plain.compute_capped_targets(
        sizes, dict(zip(sizes, cycle(PLAN.weights))), 1.5, 2
    )
    documents = mix.documents.collect()
    assert to_multiset(mix.documents.select("id", "size")) == to_multiset(
        (n, len(words(t))) for n, t, _ in rows
    )
    for name in sizes:
        source_rows = [row for row in documents if row.source == name]
        assert all(row.source_size == sizes[name] for row in source_rows)
        assert all(row.target == pytest.approx(targets[name]) for row in source_rows)
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= PLAN.block_tokens
        )
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_shard_quotas_match_highest_averages_allocation(mix, rows):
    targets = dict(mix.documents.select("source", "target").collect())
    allocations = expected_block_allocations(plain.source_sizes(rows), targets, PLAN)
    quotas = Counter(
        (block_index // PLAN.shard_blocks, name)
        for block_index, name in enumerate(allocations)
    )
    assert {
        (shard, name): blocks for shard, name, blocks in mix.quotas.collect()
    } == quotas


def test_blocks_are_full_except_last_of_exhausted_source(mix):
    blocks = mix.pieces.groupBy("seat", "source").sum("length").collect()
    partial_block_counts = Counter(
        name for _, name, tokens in blocks if tokens != PLAN.block_tokens
    )
    assert sorted(block_index for block_index, _, _ in blocks) == list(
        range(len(blocks))
    )
    assert set(partial_block_counts.values()) == {1}


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, rows, many_partitions):
    repartitioned = mix_sources(table(spark, rows[::-1]).repartition(5), PLAN)
    assert to_multiset(repartitioned.pieces) == to_multiset(mix.pieces)
    reseeded = mix_sources(table(spark, rows), replace(PLAN, seed=1))
    assert to_multiset(reseeded.documents) != to_multiset(mix.documents)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(n, generate_text(n, 10), [None, "a", "b"][n % 3]) for n in range(30)]
    plan = MixPlan({None: 3, "a": 1, "absent": 9}, budget=0.4, block_tokens=10)
    tokens_by_source = (
        mix_sources(table(spark, rows), plan).documents.groupBy("source").sum("taken")
    )
    assert dict(tokens_by_source.collect()) == {None: 90, "a": 30, "b": 0}


def test_resampling_preserves_whole_documents_and_conflicting_columns(spark, mix, rows):
    resampled_df = resample_documents(
        corpus.with_conflicting_columns(table(spark, rows), "taken"), PLAN
    )
    corpus.assert_conflicting_columns_preserved(resampled_df)
    expected_copies = Counter()
    for row in mix.documents.filter("size > 0").collect():
        expected_copies[(row.id,)] += floor(row.taken / row.size + 0.5)
    assert to_multiset(resampled_df.select("doc_id")) == +expected_copies
    assert set(to_multiset(resampled_df.select("doc_id", "text", "source"))) <= set(
        rows
    )


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, "", "a")]])
def test_samples_nothing_when_input_has_no_words(spark, wordless):
    mix = mix_sources(table(spark, wordless), PLAN)
    assert to_multiset(mix.documents.select("target", "taken")) == to_multiset(
        [(0.0, 0)] * len(wordless)
    )
    assert mix.quotas.isEmpty()
