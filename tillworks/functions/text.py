"""String parsing expressions. Unparseable values become null, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    trim,
    when,
    zeroifnull,
)

# Spark's casts accept more than the source formats allow (' 6', '1d', 'NaN', a bare date),
# so validate the format before casting.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*)'


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def whole_number(text: Column, width: str = "int") -> Column:
    """Parse optionally signed ASCII digits as `width` ('int' or 'bigint'); null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(width))


def finite_or_null(number: Column) -> Column:
    """Convert NaN and infinite values to null."""
    return when(F.abs(number) < math.inf, number)


def decimal_number(text: Column) -> Column:
    """Parse a finite double, allowing a decimal point, an exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_exact_integer(text: Column) -> Column:
    """Parse a decimal string that is exactly a 32-bit integer, such as 10, 10.0 or 1e1.

    The check uses the digits because a double would round away 1e-400 or a 20th decimal place.
    """
    digits = extract_digits(regexp_extract(text, "^[^eE]*", 0))
    decimal_places = length(regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = zeroifnull(regexp_extract(text, "[eE](.*)", 1).try_cast("double"))
    significant_length = length(rtrim(digits, lit("0")))
    is_integer = (significant_length == 0) | (
        decimal_places - (length(digits) - significant_length) <= exponent
    )
    return coalesce(
        whole_number(text), when(is_integer, decimal_number(text).try_cast("int"))
    )


def wall_time(text: Column) -> Column:
    """Parse a valid timestamp in strict yyyy-MM-dd HH:mm:ss format as `timestamp_ntz`."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    `from_csv` needs the field count up front and hides whether a line had too few or too many.
    A quoted field extends to its closing quote or the end of the line. Quotes inside it are
    escaped by doubling, and backslashes are literal.
    """

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, rf'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def extract_digits(text: Column) -> Column:
    """Strip everything but ASCII digits from a string, such as a phone or card number."""
    return regexp_replace(text, "[^0-9]+", "")


def normalise_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return non_empty(lower(trim(text)))


def canonical_customer_id(customer_id: Column) -> Column:
    """Strip the '.0' suffix added when an upstream producer reads a numeric ID as a float."""
    stripped = regexp_replace(customer_id, r"^([0-9]+)\.0\z", "$1")
    return when(customer_id.endswith(".0"), stripped).otherwise(customer_id)
