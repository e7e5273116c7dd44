"""Strict JSON parsing for string columns.

By default ``from_json`` accepts single quotes, ignores content after the first value, coerces an
object to a single-element array, and returns null for both ``null`` and malformed input. The feeds
need to distinguish these cases, so the text is parsed inside a wrapper object whose sentinel key
comes next only if the text is exactly one well-formed value.

Spark also normalizes nested values that it reads as strings, e.g. ``1.50`` to ``1.5``. Where that
matters, each token is first encoded into a form that normalization leaves unchanged.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    map_keys,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from ratebook.functions.binding import let
from ratebook.schemas.table import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_WORD_ARRAY = r'\A\["\w+"\]\z'
# The sentinel key is random so that input text cannot spoof the end of the wrapper object.
_SENTINEL_KEY = f"_{uuid.uuid4().hex}"
# Matches a key with its colon, a string, a number, or a run of punctuation and literals.
_TOKEN = rf'{_STRING_LITERAL}(?:\s*+:)?|[-0-9][-+.0-9eE]*+|[^\s"0-9-]++'
# Matches the start of any escape sequence except those for non-ASCII characters.
_ASCII_ESCAPE = r'(\\["\\])|\\(?!u(?!00[0-7]))'


def is_malformed(text: Column) -> Column:
    """Check whether the text is non-null and is not exactly one well-formed JSON value."""
    wrapped = concat(lit('{"":'), text, lit(f',"{_SENTINEL_KEY}":true}}'))
    parses_in_object = from_json(
        wrapped, f"{_SENTINEL_KEY} boolean", _STRICT_JSON_OPTIONS
    )[_SENTINEL_KEY]
    parses_in_array = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return text.isNotNull() & ~(parses_in_object & parses_in_array).eqNullSafe(True)


def is_array(text: Column) -> Column:
    """Check whether the text is a well-formed JSON array without deserializing its elements."""
    return text.rlike(r"\A\s*\[") & ~is_malformed(text)


def is_object(text: Column) -> Column:
    """Check whether the text is a well-formed JSON object without deserializing its values."""
    return text.rlike(r"\A\s*\{") & ~is_malformed(text)


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null on malformed input or any schema mismatch."""
    wrapped = concat(lit('{"_frame":{"":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}'))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_single_value = get(map_keys(parsed["_frame"]), 1) == _SENTINEL_KEY
        return when(is_single_value & parsed["_misfit"].isNull(), parsed["_frame"][""])

    schema = f"_frame map<string, {data_type}>, _misfit string"
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def parse_json_objects(text: Column, schema: str) -> Column:
    """Parse a well-formed JSON array into structs of ``schema``; return null for any other text.

    Non-object elements become null and keep their position. Only arrays with a schema mismatch
    fall back to per-element parsing; all others are parsed once.
    """
    # Blank out string literals so that a string containing JSON is not mistaken for an object.
    masked_json = regexp_replace(text, _STRING_LITERAL, '""')
    parsed_per_element = zip_with(
        parse_json_strict(text, "array<string>"),
        from_json(masked_json, "array<string>"),
        lambda element, masked: when(
            masked.startswith("{"), from_json(element, schema)
        ),
    )
    return coalesce(
        parse_json_strict(text, f"array<struct<{schema}>>"),
        when(json_array_length(text) > 0, parsed_per_element),
    )


def parse_objects_verbatim(text: Column, keys: Collection[str]) -> Column:
    """Parse like :func:`parse_json_objects`, but into string fields without normalizing values.

    Strings yield their content; other values yield their JSON with no whitespace between tokens.
    Non-ASCII characters are returned unescaped, even if the input escapes them.
    """
    parsed = parse_json_strict(
        text, f"array<struct<{to_ddl(dict.fromkeys(keys, 'string'))}>>"
    )
    return coalesce(
        when(~_needs_encoding(text), parsed),
        when(is_array(text), parse_encoded_objects(encode_json_tokens(text), keys)),
    )


def _needs_encoding(text: Column) -> Column:
    """Check for content Spark may normalize: fractions, exponents, ``-0``, escapes or emoji."""
    is_ascii = octet_length(text) == length(text)
    return (
        text.rlike(r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])")
        | text.contains("\\u")
        | text.contains("\\/")
        | (~is_ascii & text.rlike(r"[^\x{0}-\x{FFFF}]"))
    )


def encode_json_tokens(text: Column) -> Column:
    """Encode each string and number in well-formed JSON as a ``~``-prefixed, URL-encoded string."""

    def encode_content(token: Column) -> Column:
        escaped = regexp_replace(
            regexp_extract(token, '(?s)".*"', 0), _ASCII_ESCAPE, r"\\\\$1"
        )
        return url_encode(_parse_string_literal(escaped))

    def encode_token(token: Column) -> Column:
        return (
            when(token.rlike(r"\A[0-9-]"), format_string('"~%s"', url_encode(token)))
            .when(~token.startswith('"'), token)
            .when(token.endswith(":"), format_string('"%s":', encode_content(token)))
            .otherwise(format_string('"~%%22%s%%22"', encode_content(token)))
        )

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), encode_token), ""
    )


def decode_string_token(value: Column) -> Column:
    """Decode an encoded string token that was parsed as text; return null for any other value."""
    return when(
        value.startswith("~%22"),
        _parse_string_literal(url_decode(substr(value, lit(2)))),
    )


def _parse_string_literal(literal: Column) -> Column:
    return from_json(concat(lit("["), literal, lit("]")), "array<string>")[0]


def parse_encoded_objects(
    text: Column, keys: Collection[str], **nested_keys: Collection[str]
) -> Column:
    """Parse already encoded JSON like :func:`parse_objects_verbatim`.

    ``nested_keys`` maps each field that holds an array of objects to the keys of those objects.
    """

    def decode_value(value: Column) -> Column:
        unquoted = regexp_replace(value, r'"~([^"]*)"|\A~', "$1")
        return coalesce(decode_string_token(value), url_decode(unquoted))

    def decode_object(obj: Column) -> Column:
        nested = [
            parse_encoded_objects(obj[key], subkeys).alias(key)
            for key, subkeys in nested_keys.items()
        ]
        return let(
            transform(array(*[obj[key] for key in keys]), decode_value),
            lambda values: struct(
                *[values[i].alias(key) for i, key in enumerate(keys)], *nested
            ),
        )

    schema = to_ddl(dict.fromkeys([*keys, *nested_keys], "string"))
    return transform(
        from_json(text, "array<string>"),
        lambda element: when(
            element.startswith("{"), let(from_json(element, schema), decode_object)
        ),
    )


def string_content(variant: Column) -> Column:
    """Return the content of a JSON string, or null for any other JSON value."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def parse_json_strings(text: Column) -> Column:
    """Parse a well-formed JSON array into strings; non-string elements become null."""
    return transform(parse_json_strict(text, "array<variant>"), string_content)


def only_string(text: Column) -> Column:
    """Extract the string from a single-element JSON string array; otherwise return null."""
    # Fast path: nearly all inputs hold a single plain word and need no JSON parsing.
    return when(text.rlike(_SINGLE_WORD_ARRAY), btrim(text, lit('["]'))).when(
        json_array_length(text) == 1, get(parse_json_strings(text), 0)
    )
