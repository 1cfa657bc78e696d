"""Test SimHash fingerprints and near-duplicate groups against bitwise and all-pairs references."""

import random

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm import corpus, plain
from tests.llm.corpus import to_multiset, generate_text, table
from tests.llm.plain import (
    all_pairs_components,
    connected_components,
    hamming_distance,
    signed,
)
from tests.work import measured
from tillworks.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [
        (
            100 + n,
            f"{generate_text('original', 900)} {generate_text(n, 1 + n % 5)}",
            "d",
        )
        for n in range(30)
    ]
    return corpus.make_edge_case_documents() + near_duplicates


@pytest.mark.parametrize(
    "max_distance, max_bucket",
    [(0, 64), (1, 1), (2, 64), (2, 3), (2, 1), (3, 3), (4, 20)],
)
def test_connected_components_match_all_pairs_reference(
    spark, max_distance, max_bucket
):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < 400:
        bits = rng.sample(range(rng.choice([20, 64])), rng.randint(1, 5))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = table(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    simhash = SimHash(max_distance=max_distance, max_bucket=max_bucket)
    edges = build_fingerprint_edges(fingerprints_df, simhash).collect()
    assert all(
        high > low and hamming_distance(high, low) <= max_distance
        for high, low in edges
    )
    assert connected_components(fingerprints, edges) == all_pairs_components(
        fingerprints, max_distance
    )


def test_fingerprint_matches_reference_across_shingle_batches():
    text = "same words " * 30_000 + generate_text("rest", 40_000)
    assert SimHash().fingerprint(text.encode()) == plain.fingerprint(text)


def test_groups_edge_case_and_near_duplicate_documents(spark, rows):
    fingerprints = [(doc_id, plain.fingerprint(text)) for doc_id, text, _ in rows]
    components = all_pairs_components({fp for _, fp in fingerprints}, 2)
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            {n for n, other_fp in fingerprints if other_fp in components[fp]} - {None},
            default=None,
        )

    result = near_duplicate_groups(table(spark, rows))
    expected = [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints]
    assert to_multiset(
        result.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(table(spark, rows)).select("doc_id")
    assert to_multiset(deduplicated_df) == to_multiset(
        (get_min_doc_id(min(component)),) for component in set(components.values())
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_handles_conflicting_columns_and_empty_input(spark, operator):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "fingerprint", "root"
    )
    corpus.assert_conflicting_columns_preserved(operator(docs))
    assert operator(table(spark, [])).isEmpty()


def test_singleton_signatures_are_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    dissimilar_df = spark.range(2000).select(xxhash64("id").alias("fingerprint"))
    near_duplicates_df = spark.range(5).select(xxhash64("id").bitwiseXOR(1 << 40 | 1))
    with measured(spark) as metrics:
        assert (
            len(
                build_fingerprint_edges(
                    dissimilar_df.union(near_duplicates_df)
                ).collect()
            )
            == 5
        )
    assert 0 < metrics.shuffled_rows < 16 * 2000
