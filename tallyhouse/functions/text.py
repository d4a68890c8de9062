"""Predicates and hashes for string columns. Strings are always compared exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
    xxhash64,
)


def non_empty(col_name: str) -> Column:
    """Return whether the column is neither null nor ``''``. The result is never null."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def empty_to_null(col_name: str) -> Column:
    """Replace ``''`` with null so that aggregates skip both."""
    return when(col(col_name) != "", col(col_name))


def fingerprint(*col_names: str) -> Column:
    """Return a SHA-256 digest of the columns, to shuffle in place of wide rows.

    Value lengths are hashed too, so column boundaries are unambiguous and null is distinct
    from ``''``.
    """
    values = [col(col_name).cast("string") for col_name in col_names]
    lengths_hash = xxhash64(
        *(coalesce(octet_length(value), lit(-1)) for value in values)
    )
    return unhex(sha2(concat_ws(",", F.hex(lengths_hash), *values), 256))
