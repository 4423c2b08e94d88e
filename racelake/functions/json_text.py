"""Strict JSON decoding, and encoding that preserves unknown fields."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    unhex,
    when,
)

from racelake.functions.arrays import or_empty
from racelake.functions.reuse import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Generated randomly per process so that it cannot collide with the input text.
_SENTINEL = f"m{uuid.uuid4().hex}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_SPACE_PATTERN = rf"({_STRING_PATTERN})|\s++"
# Match the end of an unquoted number with a fraction or exponent, and all text up to and including the next one.
_FRACTION_END_PATTERN = r"[.eE][-+]?+[0-9]++\s*+[,}\]]"
_UP_TO_FRACTION_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)(-?[0-9][-+.eE0-9]++)'
)
# Matches an escaped surrogate pair, or one escaped character that is neither ASCII nor a surrogate.
_NON_ASCII_ESCAPE_PATTERN = (
    r"\\u(?i:d[89ab]..)\\u(?i:d[c-f]..)|\\u(?i:(?!00[0-7]|d[89a-f])....)"
)


def _parse_wrapped(text: Column, fields: str) -> Column:
    # from_json ignores anything after the first value. Wrapping the text in an array that ends with a sentinel
    # exposes trailing content: it causes a syntax error, adds an element, or cuts off the sentinel.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_ddl = ", ".join(filter(None, [fields, f"{_SENTINEL} BOOLEAN"]))
    return from_json(
        wrapped,
        f"{_SENTINEL} ARRAY<STRUCT<{element_ddl}>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(frame: Column) -> Column:
    items = frame[_SENTINEL]
    return coalesce(
        frame["corrupt"].isNull()
        & get(items, 0).isNotNull()
        & get(items, 1)[_SENTINEL],
        lit(False),
    )


def _unwrap_object(frame: Column) -> Column:
    return get(frame[_SENTINEL], 0).dropFields(_SENTINEL)


def is_well_formed(text: Column) -> Column:
    """Return true where the entire text is exactly one JSON object."""
    return bind_once(_parse_wrapped(text, ""), _is_single_object)


def decode_json(text: Column, fields: str) -> Column:
    """Decode ``text`` into a struct of the DDL ``fields``, whose scalars are strings; return null if malformed.

    Numbers keep their original text. A field or element of an unexpected type becomes null without affecting
    its siblings. Only texts with such a mismatch or an unquoted fractional number are parsed more than once.
    """

    def validate_and_decode(frame: Column) -> Column:
        is_simple = _is_single_object(frame) & ~text.rlike(_FRACTION_END_PATTERN)
        return when(is_simple, _unwrap_object(frame)).when(
            is_well_formed(text), _decode_preserving_numbers(text, fields)
        )

    return bind_once(_parse_wrapped(text, fields), validate_and_decode)


def _decode_preserving_numbers(text: Column, fields: str) -> Column:
    schema = f"STRUCT<{fields}>"

    def decode(quoted: Column) -> Column:
        # from_json drops a whole array if one element has the wrong type, whereas a variant is cast per element.
        def decode_leniently(frame: Column) -> Column:
            from_variant = when(
                frame["corrupt"].isNotNull(), try_parse_json(quoted).try_cast(schema)
            )
            return coalesce(from_variant, _unwrap_object(frame))

        return bind_once(_parse_wrapped(quoted, fields), decode_leniently)

    # The parser would rewrite 23.410 as 23.41, so fractional numbers are quoted and prefixed with the sentinel.
    # After parsing, the sentinel is stripped, as are the quotes inside fields that are kept as raw JSON.
    marked = to_json(
        bind_once(
            regexp_replace(text, _UP_TO_FRACTION_PATTERN, f'$1"{_SENTINEL}$2"'), decode
        )
    )
    restored = regexp_replace(marked, rf'\\"{_SENTINEL}([^\\]*)\\"|{_SENTINEL}', "$1")
    return from_json(coalesce(restored, lit("{}")), schema)


def inner_text(text: Column) -> Column:
    """Strip the outer brackets from a serialized JSON array or object."""
    return text.substr(lit(2), length(text) - 2)


def to_json_string(text: Column) -> Column:
    """Encode text as a quoted JSON string."""
    return when(text.isNotNull(), bind_once(to_json(array(text)), inner_text))


def quote_unless_json_object(text: Column) -> Column:
    """Return a JSON object unchanged and quote any other text, so that the result can be embedded in JSON."""
    return when(is_well_formed(text), text).otherwise(to_json_string(text))


def to_json_array(elements: Column) -> Column:
    """Combine an array of serialized JSON values into one serialized JSON array."""
    return concat(lit("["), array_join(or_empty(elements), ","), lit("]"))


def encode_json(fields: Mapping[str, Column], raw: Collection[str] = ()) -> Column:
    """Encode one JSON object, preserving field order, null fields and non-ASCII text.

    The fields named in ``raw`` already hold serialized JSON and are embedded verbatim.
    """

    def encode_fields(names: list[str]) -> Column:
        return to_json(
            struct(*(fields[name].alias(name) for name in names)), _KEEP_NULLS_OPTIONS
        )

    def embed_raw_field(name: str) -> Column:
        return concat(lit(f"{json.dumps(name)}:"), coalesce(fields[name], lit("null")))

    if not raw:
        return encode_fields(list(fields))
    fragments: list[Column] = []
    for is_raw, names in groupby(fields, key=lambda name: name in raw):
        fragments += (
            map(embed_raw_field, names)
            if is_raw
            else [bind_once(encode_fields(list(names)), inner_text)]
        )
    return concat(lit("{"), concat_ws(",", *fragments), lit("}"))


def compact_json(text: Column) -> Column:
    """Collapse valid JSON to one line and unescape non-ASCII text, without changing its parsed value."""
    is_multiline = text.contains("\n") | text.contains("\r")
    one_line = when(
        is_multiline, regexp_replace(text, _STRING_OR_SPACE_PATTERN, "$1")
    ).otherwise(text)
    return bind_once(
        one_line,
        lambda line: when(line.contains("\\u"), _unescape_non_ascii(line)).otherwise(
            line
        ),
    )


def _unescape_non_ascii(text: Column) -> Column:
    def unescape_token(token: Column) -> Column:
        code_units = unhex(replace(token, lit("\\u"), lit("")))
        is_escape = token.startswith("\\u") & (length(token) > 2)
        return when(is_escape, F.decode(code_units, "UTF-16BE")).otherwise(token)

    tokens = regexp_extract_all(
        text, lit(rf"{_NON_ASCII_ESCAPE_PATTERN}|\\.|[^\\]++"), 0
    )
    return array_join(transform(tokens, unescape_token), "")
