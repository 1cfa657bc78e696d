"""Shared helpers for line-level operators: hashing lines and removing them from text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_set,
    flatten,
    get,
    lower,
    octet_length,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    transform,
    trim,
    when,
    xxhash64,
)

from tillworks.llm.rows import quoted_col
from tillworks.llm.text import WORD_PATTERN, let, split_lines


def normalise_line(line: Column) -> Column:
    """Lowercase and trim the line, collapse whitespace, and replace each run of digits with 0."""
    collapsed = regexp_replace(
        line, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    return regexp_replace(lower(trim(collapsed)), "[0-9]+", "0")


def explode_hashed_lines(
    docs: DataFrame, key: Column, text_column: str, **extra_columns: Column
) -> DataFrame:
    """Return one row per line that contains a word, with the document's `key` and `extra_columns`,
    the zero-based `line_no`, a 64-bit hash of the normalised line (`line`) and its size in `bytes`.
    """
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    documents = docs.select(
        key.alias("key"), *aliased, quoted_col(text_column).alias("text")
    )
    lines = posexplode_outer(split_lines(col("text"))).alias("line_no", "text")
    return (
        documents.select("key", *extra_columns, lines)
        .filter(col("text").rlike(WORD_PATTERN))
        .select(
            "key",
            *extra_columns,
            "line_no",
            xxhash64(normalise_line(col("text"))).alias("line"),
            octet_length("text").alias("bytes"),
        )
    )


def collect_line_numbers() -> Column:
    """Aggregate a document's distinct `line_no` values into an ascending array."""
    return sort_array(collect_set("line_no"))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at `line_numbers` (ascending). A null array leaves the text unchanged."""

    def join_remaining_lines(lines: Column, boundaries: Column) -> Column:
        def slice_before(boundary: Column, index: Column) -> Column:
            start = when(index == 0, 0).otherwise(get(boundaries, index - 1) + 1)
            return F.slice(lines, start + 1, boundary - start)

        return array_join(flatten(transform(boundaries, slice_before)), "\n")

    def rebuild_text(lines: Column) -> Column:
        slice_ends = array_append(line_numbers, size(lines))
        return let(
            slice_ends, lambda boundaries: join_remaining_lines(lines, boundaries)
        )

    return when(line_numbers.isNull(), text).otherwise(
        let(split_lines(text), rebuild_text)
    )
