"""Tests that a line is removed if and only if it appears on enough distinct sites."""

import random
from collections import defaultdict

from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table
from tillworks.llm.boilerplate import (
    BoilerplateThreshold,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tillworks.operators import skew


def test_removal_matches_exact_distinct_site_counts(spark):
    rng = random.Random(2)
    lines = [generate_text(n, 3) for n in range(60)] + [""] * 5
    sites = ["hot"] * 6 + [None, *"abcdefghijk"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=5)), rng.choice(sites)) for n in range(120)
    ]
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(None, text.split("\n")):
            sites_by_line[line].add(site)
    assert {5, 6, 7, 8} <= set(map(len, sites_by_line.values()))
    expected = [
        (
            doc_id,
            "\n".join(
                line for line in text.split("\n") if len(sites_by_line[line]) < 6
            ),
        )
        for doc_id, text, _ in rows
    ]
    result = remove_boilerplate(table(spark, rows), BoilerplateThreshold(min_sites=6))
    assert to_multiset(result.select("doc_id", "clean_text")) == to_multiset(expected)


def test_threshold_is_exact_while_recounting_only_borderline_estimates(spark):
    lines = spark.range(5, 3000, 5).select(
        col("id").alias("line"), explode(sequence(lit(1), "id")).alias("site")
    )
    lines = lines.withColumn("site", xxhash64("line", "site"))
    counted_exactly = dict(
        find_boilerplate_lines(
            lines, BoilerplateThreshold(min_sites=1000, sketch_bits=8)
        ).collect()
    )
    assert set(counted_exactly) == set(range(1000, 3000, 5))
    assert counted_exactly[1000] and not counted_exactly[2995]


def test_keep_first_retains_one_copy_of_syndicated_article(spark):
    article = f"{generate_text(1)}\n{generate_text(2)}"
    rows = [(n, f"{article}\n{generate_text(1)}", f"site {n}") for n in (None, 7, 8)]
    result = remove_boilerplate(
        table(spark, rows), BoilerplateThreshold(min_sites=3), keep_first=True
    )
    assert {
        row.doc_id: (row.clean_text, row.removed_lines) for row in result.collect()
    } == {
        7: (article, [2]),
        8: ("", [0, 1, 2]),
        None: ("", [0, 1, 2]),
    }


def test_removes_only_cross_site_text_from_edge_case_rows(spark):
    rows = corpus.make_edge_case_documents()
    result = remove_boilerplate(table(spark, rows), BoilerplateThreshold(min_sites=2))
    expected = [
        (doc_id, "" if doc_id in (10, 11) else text) for doc_id, text, _ in rows
    ]
    assert to_multiset(result.select("doc_id", "clean_text")) == to_multiset(expected)


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "clean_text", "site"
    )
    corpus.assert_conflicting_columns_preserved(remove_boilerplate(docs))
    assert (
        remove_boilerplate(table(spark, []), keep_first=True)
        .select("clean_text")
        .isEmpty()
    )


def test_skewed_duplicate_rows_are_spread_across_partitions(
    spark, configure, monkeypatch, many_partitions
):
    configure("spark.sql.shuffle.partitions", "40")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    rows = [(None, "Notice\nsame", "a")] * 400 + [
        (n, "Notice", "b") for n in range(800)
    ]
    result = remove_boilerplate(table(spark, rows), BoilerplateThreshold(min_sites=2))
    actual_rows = result.select("clean_text", spark_partition_id()).collect()
    assert to_multiset(row[:1] for row in actual_rows) == {("same",): 400, ("",): 800}
    assert len({partition_id for text, partition_id in actual_rows if text}) == 3
