"""Strict JSON object parsing built on `from_json`."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    concat,
    from_json,
    get,
    greatest,
    lit,
    locate,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from tillworks.functions.columns import quoted, with_column_no_pushdown

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_message"
# Matches the start of values that `from_json` may have reformatted when reserialising them.
_RESERIALISED_PATTERN = r'^(-?[0-9]+\.[0-9]|0\z|"-?Infinity"|[\[{])'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})'
_BRACKET_OR_CONTENT_PATTERN = rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++'


def _stringify_json_values(json_text: Column) -> Column:
    """Quote the number, array and object values of a valid JSON object, preserving their text."""

    def append_token(acc: Column, token: Column) -> Column:
        depth_before = acc["depth"]
        depth_after = (
            depth_before
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        escaped = regexp_extract(to_json(array(token)), r'(?s)^\["(.*)"\]\z', 1)
        output_token = (
            when(
                greatest(depth_before, depth_after) < 2,
                regexp_replace(token, _NEXT_NUMBER_PATTERN, '$1"$2"'),
            )
            .when(depth_before < 2, concat(lit('"'), token))
            .when(depth_after < 2, concat(token, lit('"')))
            .otherwise(escaped)
        )
        return struct(
            depth_after.alias("depth"), concat(acc["text"], output_token).alias("text")
        )

    tokens = regexp_extract_all(json_text, lit(_BRACKET_OR_CONTENT_PATTERN), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(tokens, initial_state, append_token)["text"]


def extract_verbatim_fields(
    parsed: Column, json_text: Column, keys: Iterable[str]
) -> dict[str, Column]:
    """Return string fields of the `parsed` struct with their original formatting in `json_text`.

    `from_json` reserialises non-string values read as strings, so the ID 12345678.0 becomes
    '1.2345678E7'. The JSON is reparsed only where that may have happened. If it has no nesting
    or Unicode-escaped letters, a regex search for the key is enough. Unused fields are never
    evaluated.
    """
    needs_full_parse = (
        json_text.contains("[")
        | (locate("{", json_text, 2) > 0)
        | json_text.contains("\\u00")
    )
    stringified_json = _stringify_json_values(json_text)

    def extract_field(key: str) -> Column:
        field_pattern = (
            rf'"{re.escape(key)}"(?<!\\"{re.escape(key)}")\s*+:\s*+({_NUMBER_PATTERN})?'
        )
        last_number = try_element_at(
            regexp_extract_all(json_text, lit(field_pattern), 1), lit(-1)
        )
        reparsed = from_json(
            stringified_json, f"{quoted(key)} string", _STRICT_JSON_OPTIONS
        )[key]
        return (
            when(
                parsed[key].isNull() | ~parsed[key].rlike(_RESERIALISED_PATTERN),
                parsed[key],
            )
            .when(needs_full_parse, reparsed)
            .otherwise(get(array_remove(array(last_number, parsed[key]), ""), 0))
        )

    return {key: extract_field(key) for key in keys}


def with_parsed_json(
    df: DataFrame, name: str, json_text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Parse the typed `fields` of a JSON object into struct column `name`. Keys are case-sensitive.

    A missing or mistyped field becomes null without affecting the others. The struct is null
    unless the input is exactly one complete object. `from_json` ignores trailing content, so the
    input is wrapped in an array with a sentinel second element that the parser must reach. The
    sentinel holds a hash of the input, so the input cannot spoof it.
    """
    fields_ddl = ", ".join(
        f"{quoted(key)}: {data_type}" for key, data_type in fields.items()
    )
    sentinel_hash = xxhash64(json_text)
    parsed_array = from_json(
        concat(
            lit("["),
            json_text,
            lit(f',{{"{_END_SENTINEL}":'),
            sentinel_hash.cast("string"),
            lit("}]"),
        ),
        f"array<struct<{fields_ddl}, {_END_SENTINEL}: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = (size(name) == 2) & (
        get(name, 1)[_END_SENTINEL] == sentinel_hash
    )
    return with_column_no_pushdown(df, name, parsed_array).withColumn(
        name, when(is_single_object, get(name, 0))
    )
