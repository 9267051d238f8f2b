"""JSON parsing expressions that tolerate malformed payloads."""

import json
import re
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from odograph.functions.columns import ColumnOrName, as_column, is_finite

# Standard JSON, plus the unquoted NaN and Infinity that some trackers emit.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Sentinel appended to each payload before parsing. It is random so that payloads cannot spoof it.
_END_KEY = "_end"
_END_VALUE = secrets.token_urlsafe(8)

_DECIMAL_NUMBER = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_TEXT_OPENING_WITH_BRACE = r'"(?:\{|\\u007[bB])'

# Match one object key and its scalar value. Each match is anchored to the end of the previous one,
# so nothing inside a string or after a nested or malformed value can match.
_JSON_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_JSON_SCALAR_VALUE = (
    rf'("){_JSON_STRING_CONTENT}"|-?(?!0\d)(\d)\d*+(?:\.\d++)?+|(true|false|null)'
)
_JSON_SCALAR_MEMBER = (
    rf'\G([{{,] *+"{_JSON_STRING_CONTENT}": *+)(?:{_JSON_SCALAR_VALUE})(?=[,}}])'
)

_STRING_ARRAY_TYPE = ArrayType(StringType())

JsonSchema = StructType | MapType | ArrayType


def parse_wrapped_json(payload: ColumnOrName, schema: JsonSchema) -> Column:
    """Parse UTF-8 bytes or a string as the first element of ``[<payload>,<sentinel>]``.

    Plain ``from_json`` ignores trailing content and cannot distinguish ``{}`` from malformed JSON.
    With this wrapper, the sentinel is the second element only if the payload is a single valid
    value matching ``schema``, which :func:`unwrap_json_value` checks. Map and array schemas must
    accept string values.
    """
    sentinel = json.dumps(
        [_END_VALUE] if isinstance(schema, ArrayType) else {_END_KEY: _END_VALUE}
    )
    if isinstance(schema, StructType):
        schema = StructType([*schema]).add(_END_KEY, "string")
    text = try_validate_utf8(as_column(payload).cast("string"))
    wrapped = concat(lit("["), text, lit(f",{sentinel}]"))
    return from_json(wrapped, ArrayType(schema), _JSON_OPTIONS)


def unwrap_json_value(parsed: ColumnOrName, schema: JsonSchema) -> Column:
    """Return the value parsed by :func:`parse_wrapped_json`, or null if the payload was invalid."""
    value = get(parsed, 0)
    sentinel = get(parsed, 1)
    token = (
        get(sentinel, 0)
        if isinstance(schema, ArrayType)
        else sentinel[_END_KEY].cast("string")
    )
    if isinstance(schema, StructType):
        return when(token == _END_VALUE, value).dropFields(_END_KEY)
    return when(token == _END_VALUE, value)


def nullify_nonstandard_infinity(
    number: Column, key: str, payload: ColumnOrName
) -> Column:
    """Return the number, or null if it came from a nonstandard infinity literal such as ``INF``."""
    pattern = rf'"{re.escape(key)}"\s*+:\s*+"?+(?:\+Infinity|[+-]?+INF)'
    is_nonstandard = as_column(payload).cast("string").rlike(pattern)
    return when(is_finite(number) | ~is_nonstandard, number)


def json_objects(text: ColumnOrName) -> Column:
    """Extract an array of JSON object strings from a single JSON object or a JSON array.

    Non-object array elements become null, so the remaining elements keep their indices.
    """
    text = as_column(text)
    elements = _parse_json_strict(text, _STRING_ARRAY_TYPE)
    # Parsing unquotes string elements, so one starting with a brace could be mistaken for an object.
    # Reparse only the rare arrays that may contain one, with the leading brace removed from strings.
    sanitized = regexp_replace(text, _TEXT_OPENING_WITH_BRACE, '"')
    reparsed = when(
        text.rlike(_TEXT_OPENING_WITH_BRACE),
        _parse_json_strict(sanitized, _STRING_ARRAY_TYPE),
    )
    objects = zip_with(
        elements,
        coalesce(reparsed, array()),
        lambda element, stripped: when(
            coalesce(stripped, element).startswith("{"), element
        ),
    )
    is_object = _parse_json_strict(
        text, MapType(StringType(), StringType())
    ).isNotNull()
    return when(text.rlike(r"^\s*\["), objects).when(is_object, array(text))


def _parse_json_strict(text: Column, schema: JsonSchema) -> Column:
    # Bind the parsed array to a lambda variable so that Spark does not reparse it per reference.
    return transform(
        array(parse_wrapped_json(text, schema)), lambda x: unwrap_json_value(x, schema)
    )[0]


def json_outline(payload: ColumnOrName) -> Column:
    """Normalize a payload by emptying strings and truncating numbers to one digit (best effort).

    Keys, types and validity are preserved, and most messages reduce to a few distinct results.
    """
    text = try_validate_utf8(as_column(payload).cast("string"))
    return regexp_replace(text, _JSON_SCALAR_MEMBER, "$1$2$2$3$4")


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = substring_index(
        coalesce(schema_of_variant(variant), lit("VOID")), "<", 1
    )
    type_mapping = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    lookup = create_map(
        *(lit(type_name) for pair in type_mapping.items() for type_name in pair)
    )
    return coalesce(try_element_at(lookup, spark_type), lit("number"))


def lenient_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, returning null for any other input."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)
