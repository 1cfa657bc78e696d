"""Test URL rules, model scores against a Python reference, and accuracy on unmatched URLs.

All URLs are synthetic.
"""

import random
import re
from collections import Counter, defaultdict
from math import log

import pytest

from tests.llm import corpus
from tests.llm.corpus import to_multiset, table
from tillworks.llm.settings import URL_RULES
from tillworks.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    calibrate_threshold,
    classify_urls,
)

PAGE_SCHEMA = "page_id bigint, url string"
RULES = [UrlRule(ALLOW, "edu"), UrlRule(BLOCK, "biz")]
STEMS = {
    ALLOW: "library physics history lecture archive journal".split(),
    BLOCK: "casino pills jackpot winner cheap bonus".split(),
}
MATCHED_URL_CASES = [
    (
        "https://WWW.Example.NET/en/1?x=/#y",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    (
        "http://a.example.com/de/x#://b.org/fr/",
        "a.example.com",
        "/de/x",
        "example.com/de/",
        BLOCK,
    ),
    ("://É.org/fr/\né", "É.org", "/fr/\né", "org/fr/", ALLOW),
    (
        "x://a.org/fr/" + "long/" * 20_000,
        "a.org",
        "/fr/" + "long/" * 20_000,
        "org/fr/",
        ALLOW,
    ),
]
UNMATCHED_URL_CASES = [
    ("https://example.net", "example.net", ""),
    ("https://example.net?/en/", "example.net", ""),
    ("https://example.net:80/en/", "example.net:80", "/en/"),
    ("https://internet/", "internet", "/"),
    ("example.net/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def generate_urls(verdict: str, suffix: str, count: int) -> list[str]:
    rng = random.Random(verdict + suffix)
    parts = (rng.choices(STEMS[verdict], k=3) for _ in range(count))
    return [f"https://{a}-{b}.{suffix}/{c}/{n}" for n, (a, b, c) in enumerate(parts)]


def marked(url: str) -> str:
    return (
        "^^"
        + re.sub("[^a-z0./:?&=#%_~+@-]", "*", re.sub(r"\d", "0", url.lower()))
        + "$"
    )


def reference_log_likelihood(url: str, training_urls: list[str]) -> float:
    ngram_counts = defaultdict(Counter)
    for text in map(marked, training_urls):
        for i in range(2, len(text)):
            for order in range(3):
                ngram_counts[text[i - order : i]][text[i]] += 1
    text, total = marked(url), 0.0
    for i in range(2, len(text)):
        prob = 1 / 42
        for counts in (ngram_counts[text[i - order : i]] for order in range(3)):
            if counts.total() >= 2:
                prob = (counts[text[i]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += log(prob)
    return total / (len(text) - 2)


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_rows(spark):
    urls = [case[0] for case in MATCHED_URL_CASES + UNMATCHED_URL_CASES]
    pages = corpus.with_conflicting_columns(
        table(spark, [(None, url) for url in urls * 2], PAGE_SCHEMA), "Score"
    )
    result = classify_urls(pages, URL_RULES)
    corpus.assert_conflicting_columns_preserved(result)
    matched_df = result.filter("rule IS NOT NULL")
    unmatched_df = result.filter("rule IS NULL")
    assert to_multiset(
        matched_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(MATCHED_URL_CASES * 2)
    assert to_multiset(unmatched_df.select("url", "host", "path")) == to_multiset(
        UNMATCHED_URL_CASES * 2
    )
    assert {row.verdict for row in unmatched_df.collect()} <= {ALLOW, BLOCK}


def test_scores_match_witten_bell_reference(spark):
    allowed = generate_urls(ALLOW, "edu", 15)
    blocked = generate_urls(BLOCK, "biz", 10)
    urls = [*allowed, *blocked, "HTTP://unseen.example/é 42", "", allowed[0]]
    model = UrlModel(max_order=2, holdout_one_in=10**9)
    for row in classify_urls(
        table(spark, enumerate(urls), PAGE_SCHEMA), RULES, model
    ).collect():
        log_ratio = reference_log_likelihood(
            row.url, allowed
        ) - reference_log_likelihood(row.url, blocked)
        assert row.score == pytest.approx(log_ratio, abs=1e-5)


def test_model_generalises_to_unmatched_urls(spark):
    labels = {
        url: verdict for verdict in STEMS for url in generate_urls(verdict, "com", 100)
    }
    urls = [
        *generate_urls(ALLOW, "edu", 300),
        *generate_urls(BLOCK, "biz", 60),
        *labels,
    ]
    result = (
        classify_urls(table(spark, enumerate(urls), PAGE_SCHEMA), RULES)
        .filter("rule IS NULL")
        .collect()
    )
    assert sum(labels[row.url] == row.verdict for row in result) >= 0.98 * len(labels)


@pytest.mark.parametrize(
    "blocked, allowed, threshold",
    [
        ([1, 2], [4, 5], 3),
        ([1, 4], [2, *[6] * 9], 5),
        ([1, 3], [2, 4], 1.5),
        ([5], [5], 0),
        ([], [5], 0),
    ],
)
def test_threshold_maximises_balanced_accuracy(spark, blocked, allowed, threshold):
    rows = [(BLOCK, score) for score in blocked] + [(ALLOW, score) for score in allowed]
    assert (
        calibrate_threshold(table(spark, rows, "verdict string, score double"))
        == threshold
    )


def test_only_rules_block_when_a_training_class_is_missing(spark):
    urls = [*generate_urls(BLOCK, "biz", 20), "https://casino.com/"]
    result = classify_urls(table(spark, enumerate(urls), PAGE_SCHEMA), RULES)
    assert to_multiset(result.select("verdict", "threshold")) == {
        (BLOCK, None): 20,
        (ALLOW, None): 1,
    }
    assert classify_urls(table(spark, [], PAGE_SCHEMA), []).select("verdict").isEmpty()
