"""Detect credentials in text using regex patterns and guess-cost estimates.

Most of what follows 'password:' in a corpus is prose or a placeholder. Those are cheap to guess
from the corpus's own common words, dates, repeats and keyboard walks; a real secret is not.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillworks.llm.guessing import MAX_WORD_LENGTH, estimate_guess_cost
from tillworks.llm.rows import quoted_col
from tillworks.llm.text import coalesce_empty
from tillworks.sources.frames import materialized

PATTERN_KINDS = ("assign", "access", "hex")
CREDENTIAL_KIND = "credential"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, bits: double, patterns: string, "
    "value_start: int>>"
)
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile("[0-9a-f]{24,}")

# Credential contexts, in regex syntax valid in both Python and Spark. Each captures the value in
# one group: after a name, after a command-line option, after 'Bearer', or in a URL's userinfo.
_NAME_PATTERN = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access)[_-]?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERN = (
    rf"""(?i)(?:{_NAME_PATTERN}(?:[_-]?key)?["']?(?:\x20*(?:=>|:=|[:=])\x20*|\x20is\x20)"""
    rf"|--{_NAME_PATTERN}\x20+|bearer\x20+){_VALUE_PATTERN}"
    r"|://[^\s/:@]*:([^\s/@]+)@"
)
_COMPILED_CONTEXT_PATTERN = re.compile(_CONTEXT_PATTERN, re.ASCII)
# Every context or assignment contains one of these, and a substring check is much faster.
_PREFILTER_KEYWORDS = (
    "pass",
    "pwd",
    "secret",
    "token",
    "credential",
    "key",
    "bearer",
    "://",
)
# A value that only references a secret, such as ${NAME}, <your key> or read_key().
_PLACEHOLDER_PATTERN = re.compile(
    r"\$?\{.*|\$[A-Z_][A-Z0-9_]*|<.*>|%\w+%|[A-Za-z_.]+[(\[][\w.]*\]?"
)
# Passwords and placeholders ranked ahead of all corpus words, most likely first.
COMMON_PASSWORDS = (
    "password 123456 12345678 123456789 qwerty admin secret changeme example test token key your "
    "here abc123 letmein welcome login default root user guest pass none null true false api "
    "placeholder redacted hidden sample dummy required optional string value invalid incorrect "
    "iloveyou monkey dragon master sunshine princess football baseball shadow superman trustno1"
).split()


@dataclass(frozen=True)
class SecretDetectionSettings:
    """A value in a credential context is a secret if its guess cost is at least `min_bits`.

    The attacker's dictionary contains the `dictionary_words` most common words in the corpus.
    """

    min_bits: float = 24.0
    dictionary_words: int = 50_000


def build_word_ranks(docs: DataFrame, text: Column, vocab_size: int) -> dict[str, int]:
    """Rank the common passwords from 1, then the top `vocab_size` words by document frequency.

    Credentials are stripped first, so a frequently copied secret doesn't enter the dictionary.
    """
    lowered = col("lowered")
    has_keyword = greatest(
        *(lowered.contains(keyword) for keyword in _PREFILTER_KEYWORDS)
    )
    prose = when(has_keyword, regexp_replace(lowered, _CONTEXT_PATTERN, " ")).otherwise(
        lowered
    )
    words = array_distinct(regexp_extract_all(prose, lit(r"\p{L}{2,}"), 0))
    counts = (
        docs.select(lower(text).alias("lowered"))
        .select(explode_outer(words).alias("word"))
        .where(length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(count("*").alias("texts"))
    )
    with materialized(counts) as doc_freqs:
        # Derive a frequency cutoff from the small histogram of counts. Without it, every task
        # would send its own top `vocab_size` words.
        histogram = doc_freqs.groupBy("texts").count()
        num_preceding = F.sum("count").over(Window.orderBy(desc("texts"))) - col(
            "count"
        )
        top_freqs = histogram.withColumn("ahead", num_preceding).where(
            col("ahead") < vocab_size
        )
        frequent = doc_freqs.where(
            col("texts") >= lit(top_freqs.agg(F.min("texts")).first()[0])
        )
        top_words = [
            row.word for row in frequent.orderBy(desc("texts"), "word").take(vocab_size)
        ]
    ordered = dict.fromkeys([*COMMON_PASSWORDS, *top_words])
    return {word: rank for rank, word in enumerate(ordered, 1)}


def _find_candidates(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield (kind, start, end, value_start) for each candidate secret."""
    lowered = text.lower()
    has_keyword = any(keyword in lowered for keyword in _PREFILTER_KEYWORDS)
    if has_keyword:
        assignments = (
            m
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        )
        yield from (("assign", *match.span(), match.start(2)) for match in assignments)
    yield from (
        ("access", *match.span(), match.start())
        for match in _ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (
        ("hex", *match.span(), match.start()) for match in _HEX_PATTERN.finditer(text)
    )
    if has_keyword:
        for match in _COMPILED_CONTEXT_PATTERN.finditer(text):
            if not _PLACEHOLDER_PATTERN.fullmatch(match[match.lastindex]):
                yield CREDENTIAL_KIND, *match.span(match.lastindex), match.start(
                    match.lastindex
                )


def _scan_text(text: str, ranks: Mapping[str, int], min_bits: float) -> list[tuple]:
    findings, cost_cache = [], {}
    for kind, start, end, value_start in _find_candidates(text):
        if kind in ("access", "hex"):
            findings.append((kind, start, end, None, None, value_start))
            continue
        if (value := text[value_start:end]) not in cost_cache:
            bits, segments = estimate_guess_cost(value, ranks)
            cost_cache[value] = bits, "+".join(segment.pattern for segment in segments)
        if kind != CREDENTIAL_KIND or cost_cache[value][0] >= min_bits:
            findings.append((kind, start, end, *cost_cache[value], value_start))
    return sorted(findings, key=lambda finding: finding[1])


def find_secrets(
    docs: DataFrame,
    settings: SecretDetectionSettings = SecretDetectionSettings(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` array with each finding's `kind` and `start` and `end` code point offsets.
    Values in a credential context also get their guess cost in `bits` and cheapest `patterns`.

    Three kinds match by regex regardless of cost: a value of six or more characters assigned to a
    secret-like name, an access key, and 24 or more hex digits. A 'credential' is any value in a
    credential context that costs at least `min_bits`. Findings may overlap and are ordered by
    start, then by kind as listed here. An assignment spans from its name to the end of its value,
    which begins at `value_start`. For the other kinds, `value_start` equals `start`.

    Null or empty text has no findings, and long text is scanned in full. Duplicate rows get the
    same result. Ties in word frequency are broken by code point.
    """
    text = coalesce_empty(quoted_col(text_column))
    word_ranks = build_word_ranks(docs, text, settings.dictionary_words)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(word_ranks)
    findings_type = DataType.fromDDL(_FINDINGS_SCHEMA)

    @arrow_udf(findings_type)
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [
            _scan_text(value.as_py(), broadcast_ranks.value, settings.min_bits)
            for value in texts
        ]
        return pa.array(findings, to_arrow_type(findings_type))

    return docs.withColumn("secrets", scan_batch(make_valid_utf8(text)))


def _redact_text(text: str, secrets: list[dict], replacement: str) -> str:
    parts, offset = [], 0
    for start, end in sorted(
        (secret["value_start"], secret["end"]) for secret in secrets
    ):
        if start >= offset:
            parts.append(text[offset:start])
        offset = max(offset, end)
    return replacement.join([*parts, text[offset:]])


def redact_secrets(
    text: Column, secrets: Column, replacement: str = "[SECRET]"
) -> Column:
    """Replace each secret value, or run of overlapping values, with a single `replacement`.

    Text without secrets, including null, is unchanged. The rest is redacted in Python, because
    Spark would rescan the string from the start for each secret.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings)
        return pa.array(
            [
                value and _redact_text(value, spans.as_py(), replacement)
                for value, spans in pairs
            ],
            "utf8",
        )

    text_to_redact = when(size(secrets) > 0, make_valid_utf8(text))
    return coalesce(redact_batch(text_to_redact, secrets), text)
