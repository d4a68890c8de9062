"""Categorise logged requests by access kind and extract the actual API key of each."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.requests import extract_api_key
from tallyhouse.functions.rules import PATTERN_RULES, PREFIX_RULES, Rule, classify
from tallyhouse.functions.text import non_empty

# The start of the usage history (inclusive) and of the pattern rules (exclusive).
HISTORY_START = datetime(2019, 1, 1)
PATTERNS_START = datetime(2022, 3, 14)


def categorise(
    requests: DataFrame, rules: Sequence[Rule], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``ts, path, owner_id``, extracted ``key_id``, ``access_kind`` and ``extra_cols``."""
    return requests.select(
        "ts",
        "path",
        "owner_id",
        extract_api_key().alias("key_id"),
        classify(rules).alias("access_kind"),
        *extra_cols,
    )


def drop_anonymous_requests(categorised_df: DataFrame) -> DataFrame:
    """Drop anonymous requests, which have neither an owner nor a key."""
    # Compare each column once: predicate pushdown repeats the key extraction for every reference.
    return categorised_df.filter(non_empty("owner_id") | (col("key_id") != ""))


def filter_after_watermark(
    requests: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return requests strictly after ``watermark``, or all with a timestamp if it is ``None``."""
    ts = col("ts")
    return requests.filter(
        ts.isNotNull() if watermark is None else ts > timestamp_literal(watermark)
    )


def categorise_history(
    requests: DataFrame,
    rules: Sequence[Rule] = PREFIX_RULES,
    since: datetime = HISTORY_START,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Categorise non-anonymous requests at or after ``since``. Feeds all activity metrics."""
    history = requests.filter(col("ts") >= timestamp_literal(since))
    return drop_anonymous_requests(categorise(history, rules, extra_cols))


def categorise_recent(
    requests: DataFrame,
    rules: Sequence[Rule] = PATTERN_RULES,
    since: datetime = PATTERNS_START,
) -> DataFrame:
    """Categorise requests after ``since``, including anonymous ones, as the nightly job does."""
    return categorise(filter_after_watermark(requests, since), rules)
