"""Column expressions for words and lines of text. Null text is treated as empty."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it in `body`.

    Otherwise, an expression referenced inside a higher-order function's lambda is re-evaluated
    for every element, and a binary column is copied each time.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def coalesce_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column) -> Column:
    """Encode the text as UTF-8 bytes."""
    return coalesce_empty(text).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words as a bigint."""
    return size(split_words(text)).cast("bigint")


def split_lines(text: Column) -> Column:
    """Split the text on line feeds, keeping empty lines."""
    return split(coalesce_empty(text), "\n")
