"""Test guess costs against exhaustive segmentation, and secret detection against reference patterns.

All passwords, keys and tokens in this file are fake and grant no access.
"""

import random
import tracemalloc
from functools import cache
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import corpus, plain
from tests.llm.corpus import to_multiset, table
from tillworks.llm.guessing import estimate_guess_cost, patterns
from tillworks.llm.secrets import (
    CREDENTIAL_KIND,
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
)

WORD_RANKS = {"password": 1, "pass": 9, "word": 30, "summer": 200}
STRONG_PASSWORD = "k7#Vq!x2Lm"


def detect_credentials(spark, texts: list[str]) -> list[list[str]]:
    result = find_secrets(
        table(spark, [(n, text, "a") for n, text in enumerate(texts)])
    )
    return [
        [
            row.text[secret.start : secret.end]
            for secret in row.secrets
            if secret.kind == CREDENTIAL_KIND
        ]
        for row in result.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("P@ssw0rd", ["word"]),
        ("Summer1987", ["word", "date"]),
        ("24.12.1999", ["date"]),
        ("x7x7x7x7x7x7", ["repeat"]),
        ("zxcvbnmpassword", ["walk", "word"]),
        ("1qaz2wsx", ["walk", "walk"]),
        (STRONG_PASSWORD, ["brute"]),
        ("", []),
    ],
)
def test_each_pattern_is_recognised(value, expected):
    assert [
        segment.pattern for segment in estimate_guess_cost(value, WORD_RANKS)[1]
    ] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from("pass word 1999 12 qwe aa z 7".split()), max_size=7).map(
        "".join
    )
)
def test_segmentation_has_minimum_cost(value):
    matches = list(patterns(value, WORD_RANKS))

    @cache
    def min_cost(start: int) -> float:
        candidates = [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        for end in range(start + 1, len(value) + 1):
            candidates.append(
                (
                    end,
                    sum(
                        log2(10 if char.isdigit() else 26) for char in value[start:end]
                    ),
                )
            )
        return min((bits + 1 + min_cost(end) for end, bits in candidates), default=0.0)

    bits, segments = estimate_guess_cost(value, WORD_RANKS)
    assert (
        bits
        == pytest.approx(min_cost(0))
        == sum(segment.bits + 1 for segment in segments)
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_pattern_spans_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(6)
    parts = "token= ToKeN API_KEY\": ſecret= ' abc 0123456789ab AKIA FAKEFAKE 😀 : \n".split(
        " "
    )
    texts = ["".join(rng.choices([*parts, " "], k=80)) for _ in range(400)]
    rows = corpus.make_edge_case_documents() + [
        (n, text, "r") for n, text in enumerate(texts, 100)
    ]
    rows.append(
        (99, "x " * 50_000 + "secret: " + "".join(rng.choices("0a1b2c", k=20_000)), "r")
    )
    expected = [
        (doc_id, plain.find_secrets_by_pattern(text)) for doc_id, text, _ in rows
    ]
    assert {span[0] for _, spans in expected for span in spans} == set(PATTERN_KINDS)
    actual = [
        (
            row.doc_id,
            tuple(
                secret[:3] for secret in row.secrets if secret.kind != CREDENTIAL_KIND
            ),
        )
        for row in find_secrets(table(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_detects_strong_password_in_every_context(spark):
    contexts = [
        "pwd={};",
        "My password is {}.",
        '"passphrase": "{}"',
        "db://admin:{}@host/x",
    ]
    contexts += [
        "run --password {} now",
        "Authorization: Bearer {}",
        "SECRET_KEY = '{}'",
    ]
    texts = [context.format(STRONG_PASSWORD) for context in contexts]
    assert detect_credentials(spark, texts) == [[STRONG_PASSWORD]] * len(texts)


def test_ignores_placeholders_and_corpus_vocabulary(spark):
    values = [
        "changeme",
        "xxxxxxxxxxxxxxxx",
        "${DB_PASSWORD}",
        "<insert>",
        "qwerty123456",
    ]
    texts = [f"password = {value}" for value in values]
    texts += [
        "The password is unguessable.",
        "Most are unguessable.",
        f"No context: {STRONG_PASSWORD}",
    ]
    assert detect_credentials(spark, texts) == [[]] * len(texts)


def test_reports_assignment_with_guess_cost_even_if_value_is_weak(spark):
    (row,) = find_secrets(table(spark, [(1, "passwd: Dragon1999", "a")])).collect()
    (secret,) = row.secrets
    assert (secret.kind, secret.patterns) == (
        "assign",
        "word+date",
    ) and secret.bits < 20


def test_duplicated_secret_is_not_treated_as_vocabulary(spark):
    assert (
        detect_credentials(spark, ["token: vjqkzpwmfh"] * 50) == [["vjqkzpwmfh"]] * 50
    )


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f"é token={'1f' * 12}Z, pwd: {STRONG_PASSWORD} end",
        "ab" * 12,
        "clean",
        None,
    ]
    secrets_df = find_secrets(
        table(spark, [(n, text, "a") for n, text in enumerate(texts)])
    )
    redacted_df = secrets_df.orderBy("doc_id").select(
        redact_secrets(col("text"), col("secrets"), "#")
    )
    assert [row[0] for row in redacted_df.collect()] == [
        "é token=#, pwd: # end",
        "#",
        "clean",
        None,
    ]


def test_redacts_long_list_of_keys(spark):
    keys = "".join(f"é AKIA{n:016}\n" for n in range(40_000))
    secrets_df = find_secrets(table(spark, [(1, keys, "a")]))
    (redacted_text,) = secrets_df.select(
        redact_secrets(col("text"), col("secrets"), "#")
    ).first()
    assert redacted_text == "é #\n" * 40_000


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents()), "secrets", "word"
    )
    corpus.assert_conflicting_columns_preserved(find_secrets(docs))
    assert find_secrets(table(spark, [])).select("secrets").isEmpty()


def test_peak_memory_is_bounded_for_long_repetitive_value():
    value = "sd" * 2500
    tracemalloc.start()
    try:
        _, segments = estimate_guess_cost(value, WORD_RANKS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [segment[:3] for segment in segments] == [("repeat", 0, len(value))]
    assert peak_bytes < 50 * len(value)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    texts = [
        '😀 Token = "abcdef"',
        f"secret={'1f' * 12}",
        f"{'1f' * 12}api_key: abcdef",
    ]
    secrets_df = find_secrets(
        table(spark, [(n, text, "a") for n, text in enumerate(texts)])
    )
    redacted_df = secrets_df.withColumn(
        "hidden", redact_secrets(col("text"), col("secrets"), "#")
    )
    assert [
        (
            [secret[:3] for secret in row.secrets if secret.kind != CREDENTIAL_KIND],
            row.hidden,
        )
        for row in redacted_df.orderBy("doc_id").collect()
    ] == [
        ([("assign", 2, 17)], '😀 Token = "#"'),
        ([("assign", 0, 31), ("hex", 7, 31)], "secret=#"),
        ([("hex", 0, 25), ("assign", 24, 39)], "#pi_key: #"),
    ]
