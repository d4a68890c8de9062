"""Extract the effective API key, route and response time from a logged request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, when

# Requests under this path send their key in a double-encoded body: "{\"api_key_id\":\"KEY\"}"
KEY_IN_BODY_PREFIX = "/gobroker/api/_polygon"
KEY_IN_BODY = r'(?s)"\{\\"api_key_id\\":\\"(.+)\\"\}"'

_UUID = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_ID_SEGMENT = rf"(\A|/)(?:[0-9]+|{_UUID})(?=/|\z)"
_MILLISECONDS = r"\A[0-9]{1,9}(?:\.[0-9]+)?\z"


def has_key_in_body() -> Column:
    """Return whether the API key should be read from ``body`` rather than ``key_id``."""
    return col("path").startswith(KEY_IN_BODY_PREFIX)


def extract_api_key() -> Column:
    """Return the request's API key.

    For paths that send the key in the body, the body always overrides the logged key. A body in an
    unexpected format is used as the key unchanged, and a null body yields a null key.
    """
    body_key = regexp_replace("body", KEY_IN_BODY, "$1")
    return when(has_key_in_body(), body_key).otherwise(col("key_id"))


def normalize_route(path: str = "path") -> Column:
    """Replace every numeric or UUID path segment with ``:id``."""
    return regexp_replace(path, _ID_SEGMENT, "$1:id")


def has_valid_elapsed() -> Column:
    """Check that ``elapsed`` is a plain non-negative number, unlike ``12ms``, ``-1`` or ``NaN``."""
    return col("elapsed").rlike(_MILLISECONDS)


def elapsed_ms() -> Column:
    """Cast ``elapsed`` to a double, for rows that pass :func:`has_valid_elapsed`."""
    return col("elapsed").try_cast("double")
