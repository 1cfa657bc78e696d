"""Quality filters based on per-document text statistics and per-host line frequencies.

Uses only DataFrame operations; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    col,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.columns import unique_column_name, with_column_no_pushdown
from tillworks.llm.lines import explode_hashed_lines, collect_line_numbers, remove_lines
from tillworks.llm.rows import quoted_col, document_key, join_document_results
from tillworks.llm.text import (
    WORD_PATTERN,
    let,
    split_lines,
    coalesce_empty,
    split_words,
)
from tillworks.operators.skew import lookup
from tillworks.sources.frames import materialize

TEXT_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting a host's template lines and rejecting documents.

    A line is a template line if it appears in more than `max_line_documents` of a host's documents
    and in more than `max_line_share` of them. A document is rejected if template lines make up more
    than `max_removed_share` of the bytes in its non-blank lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.02
    max_removed_share: float = 0.5


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to make duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        hashed = xxhash64(
            *(get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )
        return struct(hashed.alias("hash"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            previous_hash, next_hash = (
                get(ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (previous_hash == ngram["hash"]) | (next_hash == ngram["hash"])

        return sort_array(F.filter(ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_WINDOW_WORDS))

        return _array_sum(transform(starts, count_new_words))

    last_start = size(words) - _WINDOW_WORDS
    ngrams = sort_array(transform(sequence(lit(0), last_start), hash_ngram))
    return when(
        last_start > 0, let(let(ngrams, find_repeat_starts), count_covered_words)
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of bigint `TEXT_COUNT_FIELDS` for the full text, all 0 if null or empty.

    The fields count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by trigrams that occur at least twice.
    """

    def build_counts(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(coalesce_empty(text), lit(_SYMBOL_PATTERN)),
            let(
                _non_blank_lines(text),
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            _count_repeated_ngram_words(words),
        )
        return struct(
            *(
                n.cast("bigint").alias(name)
                for name, n in zip(TEXT_COUNT_FIELDS, values)
            )
        )

    return let(split_words(text), build_counts)


def _find_template_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the (`host`, `line`) pairs that exceed both document frequency thresholds."""
    doc_count = count_distinct("document")
    host_counts = materialize(
        lines.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    frequent_lines = materialize(
        lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(col("documents") > thresholds.max_line_documents)
    )
    exceeds_share = col("documents") > thresholds.max_line_share * col("host_documents")
    return (
        lookup(frequent_lines, host_counts, ["host"], "inner")
        .filter(exceeds_share)
        .select("host", "line")
    )


def _find_lines_to_remove(
    docs: DataFrame,
    key: Column,
    text_column: str,
    host_column: str,
    thresholds: QualityThresholds,
) -> DataFrame:
    """Return the template line `numbers` and their byte `share` for each document that has any."""
    text = quoted_col(text_column)
    lines = materialize(
        explode_hashed_lines(
            docs,
            key,
            text_column,
            host=xxhash64(quoted_col(host_column)),
            document=xxhash64(text),
            all_bytes=_array_sum(transform(_non_blank_lines(text), octet_length)),
        )
    )
    return (
        lookup(
            lines,
            _find_template_lines(lines, thresholds),
            ["host", "line"],
            "left_semi",
        )
        .select("key", "line_no", "bytes", "all_bytes")
        .distinct()
        .groupBy("key")
        .agg(
            collect_line_numbers().alias("numbers"),
            (F.sum("bytes") / F.max("all_bytes")).alias("share"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove each host's template lines and flag the documents that pass the quality filters.

    Adds the `TEXT_COUNT_FIELDS` of the original text, `base_failed` (too short or too repetitive),
    `clean_text`, `n_removed_lines`, `removed_share` and `kept` (not `base_failed`, and within
    `max_removed_share`).

    Lines are counted once per distinct text, so exact copies and duplicate rows don't turn their
    own lines into template lines; they get the same result and are left for deduplication. A value
    equal to a threshold passes. Documents with a null host are grouped as one host. Lines with no
    words are never removed. Null or empty text is left unchanged and fails the length check. Long
    texts are not truncated.
    """
    key = document_key(id_column, text_column, host_column)
    counts_column = unique_column_name(docs, "counts")
    n_words = col(counts_column)["n_words"]
    n_repeated = col(counts_column)["n_repeat_words"]
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )

    def build_columns(removal: Column) -> dict[str, Column]:
        removed_share = zeroifnull(removal["share"])
        return {
            **{name: col(counts_column)[name] for name in TEXT_COUNT_FIELDS},
            "base_failed": base_failed,
            "clean_text": remove_lines(quoted_col(text_column), removal["numbers"]),
            "n_removed_lines": zeroifnull(array_size(removal["numbers"])).cast(
                "bigint"
            ),
            "removed_share": removed_share,
            "kept": ~base_failed & (removed_share <= thresholds.max_removed_share),
        }

    with_counts = with_column_no_pushdown(
        docs, counts_column, text_counts(quoted_col(text_column))
    )
    removals = _find_lines_to_remove(docs, key, text_column, host_column, thresholds)
    return join_document_results(
        with_counts, key, removals, build_columns, source=docs
    ).drop(counts_column)
