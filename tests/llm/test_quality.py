"""Test text statistics against a Python reference, and per-host boilerplate removal."""

import random

from tests.llm import corpus, plain
from tests.llm.corpus import to_multiset, generate_text, table
from tillworks.llm.quality import TEXT_COUNT_FIELDS, QualityThresholds, evaluate_quality

FOOTER = "Copyright 2024 by the shop"


def collect_quality_results(spark, rows, **thresholds) -> dict:
    result = evaluate_quality(table(spark, rows), QualityThresholds(**thresholds))
    return {row.doc_id: row for row in result.collect()}


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "ab ", "#\n", "\n", "\t", "é "]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(200)
    ]
    rows = corpus.make_edge_case_documents() + [
        (100 + n, text, "r") for n, text in enumerate(random_texts)
    ]
    result = evaluate_quality(table(spark, rows)).select(
        "doc_id", *TEXT_COUNT_FIELDS, "base_failed"
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, *plain.text_counts(text)) for doc_id, text, _ in rows
    )


def test_edge_case_rows_preserve_text_and_fail_only_base_rules(spark):
    for row in evaluate_quality(
        table(spark, corpus.make_edge_case_documents())
    ).collect():
        assert (row.clean_text, row.kept) == (row.text, not row.base_failed)


def test_removes_line_only_from_hosts_where_it_exceeds_threshold(spark):
    variants = [FOOTER, FOOTER.upper(), "\tcopyright  1999 by the shop\r", FOOTER]
    rows = [
        (n, f"{line}\n{generate_text(n)}\n\n{line}", None)
        for n, line in enumerate(variants)
    ]
    rows += [(n, f"{generate_text(n)}\n{FOOTER}", "at the limit") for n in (10, 11, 12)]
    result = collect_quality_results(spark, rows, max_line_documents=3)
    assert all(result[n].clean_text == f"{generate_text(n)}\n" for n in range(4))
    assert [result[n].n_removed_lines for n in (0, 2, 10)] == [2, 2, 0]
    assert all(row.kept for row in result.values())


def test_removes_line_only_if_it_also_exceeds_max_line_share(spark):
    rows = [
        (n, generate_text(n) + f"\n{FOOTER}" * (n < 4) + "\nMenu" * (n < 5), "h")
        for n in range(8)
    ]
    result = collect_quality_results(
        spark, rows, max_line_documents=1, max_line_share=0.5
    )
    assert result[0].clean_text == f"{generate_text(0)}\n{FOOTER}"


def test_rejects_mostly_boilerplate_document(spark):
    rows = [
        (n, f"{generate_text('template')}\n{generate_text(n, 10 + 100 * n)}", "h")
        for n in range(3)
    ]
    result = collect_quality_results(spark, rows + rows[1:2], max_line_documents=2)
    assert [(row.base_failed, row.kept) for row in map(result.get, range(3))] == [
        (False, False),
        (False, True),
        (False, True),
    ]


def test_exact_duplicates_are_not_treated_as_boilerplate(spark):
    result = collect_quality_results(
        spark, [(n, generate_text("copy"), "h") for n in range(20)]
    )
    assert all(row.kept and row.n_removed_lines == 0 for row in result.values())


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "kept", "N_WORDS"
    )
    corpus.assert_conflicting_columns_preserved(result := evaluate_quality(docs))
    assert dict(result.dtypes)["kept"] == "boolean"
    assert evaluate_quality(table(spark, [])).select("kept").isEmpty()
