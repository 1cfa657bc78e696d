"""Per-stage and end-to-end tests of the corpus pipeline on synthetic and edge-case documents."""

import re
from itertools import takewhile

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.compare import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table
from tillworks.sources.frames import materialize

COOKIE_NOTICE = "This site uses cookies"


def make_pipeline_documents() -> list[tuple]:
    """Build a 12-site corpus with a shared notice, one site's menu, duplicates and junk text."""
    rows = [
        (n, f"{generate_text(n, 300)}\n{COOKIE_NOTICE}", f"site {n % 12:02}")
        for n in range(24)
    ]
    rows += [
        (n, f"Home and garden\n{generate_text(n, 300)}", "site 00")
        for n in range(30, 40)
    ]
    rows += [(n, generate_text("copied", 300), "site 00") for n in (50, 51)]
    rows += [(52, generate_text("copied", 300).replace("ba", "BA"), "site 01")]
    return rows + [(60, "too short", "site 00"), (61, "buy it now " * 50, "site 00")]


def test_each_stage_produces_expected_output(spark):
    text_length = length("text").cast("bigint")
    docs = table(spark, make_pipeline_documents()).withColumn("n_chars", text_length)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == ["doc_id", "text", "source", "n_chars"]
        assert docs.filter(col("n_chars") != text_length).isEmpty()
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    filtered, cleaned, deduplicated, mixed = stage_outputs
    assert (
        set(filtered)
        == set(cleaned)
        == {row[0] for row in make_pipeline_documents()} - {60, 61}
    )
    assert (filtered[30], filtered[0]) == (
        generate_text(30, 300),
        f"{generate_text(0, 300)}\n{COOKIE_NOTICE}",
    )
    assert [doc_id for doc_id, text in cleaned.items() if COOKIE_NOTICE in text] == [0]
    assert set(cleaned) - set(deduplicated) == {51, 52}
    assert mixed.items() <= deduplicated.items()
    assert docs.count() == pytest.approx(1.5 * len(deduplicated), abs=3)
    chunks = corpus_pipeline.pack_sequences(spark, docs, "")
    assert to_multiset(chunks.filter("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [7, 10, 11, 12, 12, 13, 13, None, -14]),
        ("line_dedup", [row[0] for row in corpus.make_edge_case_documents()]),
        ("simhash_near_dedup", [1, 4, 5, 6, 7, 8, 9, 10, 12, 13, 13, None, -14]),
        ("packing", [row[0] for row in corpus.make_edge_case_documents()]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, ids):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "kept", "clean_text"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes
        corpus.assert_conflicting_columns_preserved(result)
    assert to_multiset(result.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in ids
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_shuffles_document_text_once(spark, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = materialize(table(spark, make_pipeline_documents()))
    plan_lines = get_physical_plan(
        dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    ).splitlines()
    (scan_index,) = (
        i for i, line in enumerate(plan_lines) if "FileScan parquet [doc_id" in line
    )
    branch = takewhile(
        lambda line: not re.search("Join|Scan", line), reversed(plan_lines[:scan_index])
    )
    assert sum("Exchange" in line for line in branch) == 1


def test_mixing_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "taken"
    )
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.dtypes == docs.dtypes
    assert to_multiset(mixed) <= to_multiset(
        docs.filter(col("text").rlike(r"\S")).collect() * 2
    )


@pytest.mark.parametrize("rows", [make_pipeline_documents(), [(1, None, None)], []])
def test_pipeline_writes_full_sequences_or_empty_output(spark, tmp_path, rows):
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    sequences = sorted(spark.read.parquet(str(tmp_path / "sequences")).collect())
    assert {row.tokens for row in sequences[:-1]} == (
        {4096} if len(rows) > 1 else set()
    )
    assert all(len(row.ids) == 4 * 4096 for row in sequences)
