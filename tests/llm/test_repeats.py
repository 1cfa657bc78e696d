"""Test substring deduplication against a brute-force count of every window in every text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm import corpus, plain
from tests.llm.corpus import to_multiset, generate_text, table
from tillworks.llm.phrases import ParsingSettings, suffix_ranks
from tillworks.llm.repeats import remove_repeats
from tillworks.operators import skew


def assert_matches_reference(docs, rows, parsing: ParsingSettings) -> list:
    result = (
        remove_repeats(docs, parsing).withColumn("task", spark_partition_id()).collect()
    )
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        plain.remove_repeated_spans(rows, parsing.window)
    )
    return result


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=1).map(bytes), min_size=1)
)
def test_suffix_ranks_match_lexicographic_order(words):
    suffixes = [word[offset:] for word in words for offset in range(len(word))]
    sorted_suffixes = sorted(set(suffixes))
    assert suffix_ranks(words).tolist() == [
        sorted_suffixes.index(suffix) for suffix in suffixes
    ]


def test_phrases_cover_each_window_once_and_compress_periodic_text():
    for text in (generate_text(0, 500).encode(), b"a" * 9000, b"abc" * 3000):
        starts, _, windows, copies = np.array(
            [phrase[2:] for phrase in ParsingSettings().phrases(text)]
        ).T
        assert [*starts, len(text) - 199] == [0, *np.cumsum(windows * copies)]
        assert len(starts) < len(text) / 30


def test_handles_edge_case_rows_and_repeats_near_window_size(spark):
    def make_passage(length: int) -> str:
        return generate_text(length, 100).encode("ascii", "ignore")[:length].decode()

    rows = corpus.make_edge_case_documents() + [
        (100 + length + 10 * copy_id, f"{copy_id}{make_passage(length)}{copy_id}", "a")
        for length in (199, 200, 201)
        for copy_id in (1, 2)
    ]
    passages = make_passage(300)[:150], make_passage(300)[150:], make_passage(300)
    rows += [(400 + n, text, "a") for n, text in enumerate(passages)]
    rows += [
        (410, f"{make_passage(250)}|{make_passage(250)}", "a"),
        (411, "y" * 200, "a"),
    ]
    rows += [(412, "z" * 201, "a"), (413, make_passage(200) + make_passage(201), "a")]
    assert_matches_reference(
        corpus.with_conflicting_columns(table(spark, rows), "spans", "start"),
        rows,
        ParsingSettings(),
    )


@pytest.mark.parametrize(
    "window, modulus, letters", [(8, 2, "abé"), (24, 5, "ab"), (60, 999, "ab")]
)
def test_handles_near_duplicates_across_small_batches(
    spark, configure, many_partitions, window, modulus, letters
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(window)
    texts = ["".join(rng.choices(letters, k=300)) for _ in range(4)]
    while len(texts) < 90:
        first, second = rng.choices(texts, k=2)
        edit = "".join(rng.choices(letters + "\x00xyz", k=rng.randrange(12)))
        edit *= rng.choice([1, 9])
        texts.append(first[: rng.randrange(200)] + edit + second[rng.randrange(300) :])
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    assert_matches_reference(table(spark, rows), rows, ParsingSettings(window, modulus))


def test_handles_passage_repeated_in_every_document(spark, many_partitions):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {generate_text('common')} {generate_text(-n, 40)}",
            "a",
        )
        for n in range(1, 400)
    ]
    assert_matches_reference(table(spark, rows), rows, ParsingSettings())


def test_hot_key_is_spread_across_partitions(
    spark, configure, monkeypatch, many_partitions
):
    configure("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    rows = [(None, generate_text("hot"), "a")] * 300 + [
        (n, generate_text(n), "a") for n in range(100, 700)
    ]
    rows += [
        (700, f"{generate_text(700)} {generate_text('hot', 40)}", "a"),
        *corpus.make_edge_case_documents(),
    ]
    result = assert_matches_reference(table(spark, rows), rows, ParsingSettings())
    assert len({row.task for row in result if row.doc_id is None and row.spans}) > 1


def test_handles_empty_input(spark):
    assert_matches_reference(table(spark, []), [], ParsingSettings())


def test_long_text_parsed_in_chunks_matches_shifted_near_duplicate(spark):
    text = generate_text("long", 45_000)
    rows = [(1, text, "a"), (2, "shifted " + text.replace("bade", "edit"), "a")]
    assert_matches_reference(table(spark, rows), rows, ParsingSettings())
