"""Normalize the rare JSON documents that Spark's variant type would serialize incorrectly.

A variant converts numbers with more than 38 digits to floats, sorts keys by UTF-16 code unit rather
than by code point, and loses unpaired surrogates. Only documents that may hit one of these cases
are sent to Python; the text of all others stays in the JVM.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8, octet_length, when

# A number with fewer than 20 digits and an absolute exponent below 19 always fits in 38 digits.
_LONG_NUMBER = (
    r"[0-9](?:[0-9.]{19}|[eE][+-]?0*+(?!1[0-8]\b)[0-9]{2,}+\s*+(?:[,}\]]|\z))"
)
_HIGH = r"\\u[dD][89abAB].."
_LOW = r"\\u[dD][c-fC-F]"
# Matches an unpaired surrogate, or a character that sorts after surrogate pairs in UTF-16.
_SPECIAL_UNICODE_PATTERN = rf"{_HIGH}(?!{_LOW})|(?<![^\\]{_HIGH}){_LOW}|\\u[efEF]|[-￿]"

_NORMALIZED_JSON_TYPE = pa.struct(
    {
        "json": pa.string(),
        "members": pa.map_(
            pa.string(), pa.struct({"json": pa.string(), "text": pa.string()})
        ),
    }
)


class _Number(str):
    """A number in plain decimal notation, left unchanged if its exponent has over five digits."""

    def __new__(cls, literal: str) -> _Number:
        if len(literal.lower().partition("e")[2].lstrip("+-0")) > 5:
            return super().__new__(cls, literal)
        plain = format(Decimal(literal) or Decimal(0), "f")
        return super().__new__(
            cls, plain.rstrip("0").rstrip(".") if "." in plain else plain
        )


def _to_compact_json(value: object) -> str:
    if isinstance(value, dict):
        members = (
            f"{_to_compact_json(key)}:{_to_compact_json(value[key])}"
            for key in sorted(value)
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, _Number):
        return value
    if isinstance(value, str):
        return f'"{re.sub(r'["\\\x00-\x1f\ud800-\udfff]', _escape, value)}"'
    return json.dumps(value)


def _escape(found: re.Match) -> str:
    escaped = json.dumps(found[0])[1:-1]
    return escaped if len(escaped) == 2 else f"\\u{ord(found[0]):04X}"


def _as_text(value: object) -> str | None:
    if isinstance(value, str):
        return re.sub(r"[\ud800-\udfff]", "\N{REPLACEMENT CHARACTER}", value)
    return None if value is None else _to_compact_json(value)


def _normalize_document(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_int=_Number, parse_float=_Number)
        members = {
            _as_text(key): {"json": _to_compact_json(member), "text": _as_text(member)}
            for key, member in (value.items() if isinstance(value, dict) else ())
        }
        return {"json": _to_compact_json(value), "members": members}
    except (ValueError, RecursionError):
        return None


def _normalize_batch(texts: pa.Array) -> pa.Array:
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), _NORMALIZED_JSON_TYPE)
    return pa.array(
        [text and _normalize_document(text) for text in texts.to_pylist()],
        _NORMALIZED_JSON_TYPE,
    )


def normalize_json_edge_cases(text: Column) -> Column:
    """Return the compact ``json`` and ``members`` of an edge-case document, or null otherwise.

    Each member has a ``json`` and a ``text`` field. In ``text``, strings are unquoted and unpaired
    surrogates are replaced with U+FFFD.
    """
    may_have_non_ascii = text.contains("\\u") | (octet_length(text) > length(text))
    is_edge_case = text.rlike(_LONG_NUMBER) | (
        may_have_non_ascii & text.rlike(_SPECIAL_UNICODE_PATTERN)
    )
    return_type = "json string, members map<string, struct<json: string, text: string>>"
    return arrow_udf(_normalize_batch, return_type)(
        when(is_edge_case, make_valid_utf8(text))
    )
