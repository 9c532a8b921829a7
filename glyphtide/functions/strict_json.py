"""Strict parsing of bytes as exactly one JSON object.

By default, ``from_json`` accepts trailing text, single quotes and invalid UTF-8, and it coerces
the string ``"NaN"`` to a number. To reject these without a second parse, the value is wrapped
as the first element of a two-element array. The parser only reaches the second element, an end
marker, if the first is a complete object.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    greatest,
    is_valid_utf8,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    when,
)

# Randomly generated per application so that producers can't forge it.
END_MARKER = f"end_{secrets.token_hex(16)}"

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
# Spark coerces some strings to non-finite doubles, regardless of escaping. Prefixing every
# string value (but not the keys) prevents this.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}(?=\s*+:))*+")({_STRING_REST})'
# Spark also accepts unquoted +Infinity, +INF, -INF and INF. This pattern rejects them.
_NO_STRAY_INFINITY = rf'\A(?:[^"+I]++|"{_STRING_REST}|(?<=[eE])\+|Infinity)*+\z'
# The patterns only need to run on text containing one of these. Typical messages have none.
_SIGNIFICANT_CHARACTERS = "NI\\"


def parse_with_end_marker(value: Column, object_type: str) -> Column:
    """Parse ``[value, end marker]``. ``object_type`` must allow an ``END_MARKER`` field.

    String values keep their type, but their content may be modified.
    """
    text = value.cast("string")
    needs_sanitizing = greatest(
        *[text.contains(character) for character in _SIGNIFICANT_CHARACTERS]
    )
    prefixed = regexp_replace(text, _NEXT_STRING_VALUE, "$1_$2")
    sanitized = when(needs_sanitizing, when(text.rlike(_NO_STRAY_INFINITY), prefixed))
    valid_text = when(is_valid_utf8(text), sanitized.otherwise(text))
    wrapped_json = concat(lit("["), valid_text, lit(f',{{"{END_MARKER}":true}}]'))
    return from_json(
        wrapped_json, f"array<{object_type}>", {"allowSingleQuotes": "false"}
    )


def is_single_object(parsed: Column) -> Column:
    """Check that ``parse_with_end_marker`` read exactly one complete object. Never returns null."""
    return (
        get(parsed, 0).isNotNull()
        & get(parsed, 1)[END_MARKER].isNotNull()
        & (size(parsed) == 2)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant parsed by ``parse_with_end_marker``.

    Variants store unquoted NaN and Infinity as strings. Quoted ones were prefixed before parsing,
    so any without a prefix are numbers.
    """
    spark_type = schema_of_variant(value)
    is_non_finite = value.cast("string").isin("NaN", "Infinity", "-Infinity")
    return (
        when(value.isNull() | is_variant_null(value), "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when((spark_type == "STRING") & ~is_non_finite, "string")
        .otherwise("number")
    )
