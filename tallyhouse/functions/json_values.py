"""Strict JSON parsing into Spark's variant type, preserving numeric precision.

Spark's parser ignores trailing text after the first value and reads ``1.2e7`` as a binary float.
:func:`with_parsed_json` fixes both. A variant still cannot hold a number with more than 38 digits;
:mod:`tallyhouse.functions.json_spelling` serializes the rare documents that contain one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    schema_of_variant,
    substring_index,
    to_char,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyhouse.session import ALLOW_DUPLICATE_KEYS_SETTING

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"\A(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?0*[0-9]{1,5})?\z"
_EXPONENT_NUMBER = r"\A(0|[1-9][0-9]*)(?:\.([0-9]+))?[eE]([+-]?0*[0-9]{1,2})\z"
_FLOAT_CANDIDATE = r"[0-9](?:[eE][+-]?[0-9]++\s*+(?:[,}\]]|\z)|[0-9.]{38})"
# Splits JSON text into unsigned numbers that would be parsed as floats and the text between them.
_JSON_FRAGMENT = (
    rf'(?s)(?:{_STRING}|[^"0-9]++|[0-9.]{{1,38}}+(?![0-9.eE]))++|[0-9][0-9.eE+-]*+|.'
)


def _shorten_long_number(piece: Column) -> Column:
    """Truncate a long number: the parser rejects 1,000 digits, and a float needs far fewer."""
    return regexp_replace(
        piece, r"\A([0-9]{1,320})[0-9]*+(?:(\.[0-9]{1,320})[0-9]*+)?", "$1$2"
    )


def _expand_exponent(piece: Column) -> Column:
    """Expand scientific notation, e.g. ``1.2e3`` to ``1200``; leave other text as is."""
    integer, fraction, exponent = (
        regexp_extract(piece, _EXPONENT_NUMBER, i) for i in (1, 2, 3)
    )
    shift = exponent.cast("int")
    zeros = repeat(lit("0"), F.abs(shift) + 1)
    decimal_pos = length(zeros) + length(integer) + shift
    padded = overlay(
        concat(zeros, integer, fraction, zeros), lit("."), decimal_pos + 1, 0
    )
    expanded = regexp_replace(padded, r"\A0+(?=[0-9])|\.?0*\z", "")
    return _shorten_long_number(
        when(piece.rlike(_EXPONENT_NUMBER), expanded).otherwise(piece)
    )


def _round_half_up(places: int, piece: Column) -> Column:
    """Round a number half up from full precision if the result fits; leave other text as is."""
    rounded = when(piece.rlike(_NUMBER), piece.try_cast(f"decimal(38,{places})"))
    formatted = to_char(rounded, lit(f"{'9' * (37 - places)}0.{'0' * places}"))
    return coalesce(trim(formatted), _shorten_long_number(piece))


def with_parsed_json(
    df: DataFrame, output_col: str, input_col: str, places: int | None = None
) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``; null unless it is one valid JSON value.

    Numbers are exact if they have at most 38 digits in plain notation. Pass ``places`` if they will
    be rounded to that many decimals anyway; the rounding is then exact for any number of digits.

    To detect trailing text, the input is wrapped in an array with its own hash as a sentinel. If
    the sentinel is parsed as the second element, the first element consumed the entire input.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) != "true":
        raise RuntimeError(
            f"JSON members may repeat, so {ALLOW_DUPLICATE_KEYS_SETTING} must be true"
        )
    text = col(input_col)
    sentinel = xxhash64(input_col)
    fragments = regexp_extract_all(text, lit(_JSON_FRAGMENT), 0)
    normalized = transform(
        fragments,
        _expand_exponent if places is None else partial(_round_half_up, places),
    )
    text = when(text.rlike(_FLOAT_CANDIDATE), array_join(normalized, "")).otherwise(
        text
    )
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    has_sentinel = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    value = when(has_sentinel, try_variant_get(output_col, "$[0]", "variant"))
    return df.withColumn(output_col, parsed).withColumn(output_col, value)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: object, array, string, boolean, number or null."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    lookup = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    return when(value.isNotNull(), coalesce(lookup[spark_type], lit("number")))
