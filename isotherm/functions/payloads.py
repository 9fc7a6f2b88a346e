"""Serialization and parsing for the wire format: one UTF-8 JSON object per reading."""

import json
import secrets
from collections.abc import Container, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from isotherm.functions.columns import ColumnOrName, as_column
from isotherm.functions.numbers import finite_or_null

# Keys of the JSON wrapper around a payload. Randomized so that a sender cannot forge them and close the wrapper early.
_VALUES, _SENTINEL = (f"_{secrets.token_hex(6)}" for _ in range(2))

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_KEY_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?!\s*+:))*+)({_JSON_STRING_PATTERN})'
)
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"

# Matches from the closing quote of a numeric field's key up to its value. Starting at the quote keeps the search fast.
_NUMERIC_KEY_PATTERN = r'"(?<=_epoch"|_[fc]"|_id")\s*+:\s*+'


def encode_payload(schema: StructType) -> Column:
    """Encode the schema's columns as JSON bytes. Null fields are included; NaN and infinities become null."""
    values = [
        (
            finite_or_null(field.name).alias(field.name)
            if isinstance(field.dataType, DoubleType | FloatType)
            else col(field.name)
        )
        for field in schema
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"}).cast("binary")


def _to_json_number(text: Column) -> Column:
    """Normalize a numeric string to JSON syntax without losing precision. NaN and infinities become null."""
    zero_prefixed = regexp_replace(trim(text), r"\A(?:\+|(-))?", "$10")
    normalized = regexp_replace(zero_prefixed, r"\A(-?)0+(?=\d)|\.(?!\d)", "$1")
    return when(text.rlike(_JSON_NUMBER_PATTERN), text).when(
        normalized.rlike(_JSON_NUMBER_PATTERN), normalized
    )


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def encode_texts(
    names: Sequence[str], fields: ColumnOrName, numeric_fields: Container[str]
) -> Column:
    """Encode a string array as JSON bytes keyed by `names`, writing `numeric_fields` as numbers."""
    members = []
    for position, name in enumerate(names):
        value = (_to_json_number if name in numeric_fields else _to_json_string)(
            get(fields, position)
        )
        members.append(
            concat(
                lit(f"{json.dumps(name, ensure_ascii=False)}:"),
                coalesce(value, lit("null")),
            )
        )
    return concat(lit("{"), concat_ws(",", *members), lit("}")).cast("binary")


def payload_text(payload: ColumnOrName) -> Column:
    """Decode the payload to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(as_column(payload).cast("string"))


def unescape_slashes(text: ColumnOrName) -> Column:
    """Replace each backslash-slash pair with a slash.

    The JSON parser already handles this escape, so this is only useful for senders that double-escape.
    It also removes a literal backslash that precedes a slash, corrupting that value.
    """
    return replace(text, lit("\\/"), lit("/"))


def _rewrite_for_strict_parsing(text: Column) -> Column:
    """Rewrite the rare inputs that Spark parses too leniently, so that a single parse handles every input.

    For duplicate keys, the parser keeps the earlier value if the later one has the wrong type, so a null entry is
    inserted before each key. It also accepts infinity literals other than `Infinity` and `-Infinity`: quoted ones
    become null, and unquoted ones, which are invalid JSON, make the whole input null.
    """
    needs_rewrite = text.rlike(_NUMERIC_KEY_PATTERN + r"(?!-?\d|null)") | text.contains(
        "\\u"
    )
    without_infinities = regexp_replace(
        text, _NUMERIC_KEY_PATTERN + r'"(?:[+-]INF|\+Infinity)"', '":null'
    )
    has_unquoted_infinity = regexp_replace(text, _JSON_STRING_PATTERN, "").rlike(
        r"INF|\+I"
    )
    rewritten = when(
        ~has_unquoted_infinity,
        regexp_replace(without_infinities, _NEXT_KEY_PATTERN, "$1$2:null,$2"),
    )
    return when(needs_rewrite, rewritten).otherwise(text)


def parse_wrapped_json(text: Column, schema: StructType) -> Column:
    """Parse the text inside a JSON wrapper. Use `unwrap_json_object` to extract the result.

    On its own, `from_json` ignores trailing content and returns the same nulls for malformed JSON as
    for an empty object. The wrapper is an array of the text and a sentinel. The sentinel is the second
    element only if the text is exactly one well-formed value, so a single parse detects both problems.
    """
    element_schema = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    wrapper_schema = StructType([StructField(_VALUES, ArrayType(element_schema))])
    wrapped = concat(
        lit(f'{{"{_VALUES}":['),
        _rewrite_for_strict_parsing(text),
        lit(f',{{"{_SENTINEL}":true}}]}}'),
    )
    return from_json(wrapped, wrapper_schema, {"allowSingleQuotes": "false"})


def unwrap_json_object(wrapper: ColumnOrName) -> Column:
    """Return the object parsed by `parse_wrapped_json`, or null if the input was not exactly one JSON object."""
    values = as_column(wrapper)[_VALUES]
    return when((size(values) == 2) & get(values, 1)[_SENTINEL], get(values, 0))


def null_count(payload: ColumnOrName) -> Column:
    """Count the null values in a payload from `encode_payload` without parsing it.

    Quotes inside a JSON string are always escaped, which distinguishes them from a key's closing quote.
    """
    return regexp_count(as_column(payload).cast("string"), lit(r'":null(?<!\\":null)'))
