"""Ordered rules that map a URL path to an access kind, i.e. the product a request used."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

UNCLASSIFIED = "other"

LIVE_KINDS = ("live_v1", "live_v2")
PAPER_KINDS = ("paper_v1", "paper_v2")
API_KINDS = (*LIVE_KINDS, *PAPER_KINDS, "data")
# The market-data services log the API key but seldom its owner.
KEY_ATTRIBUTED_KINDS = ("polygon", "data")


@dataclass(frozen=True)
class Prefix:
    """Matches paths that start with exactly this text."""

    text: str
    kind: str

    def matches(self, path: Column) -> Column:
        """Return whether the rule matches ``path``, or null if the path is null."""
        return path.startswith(self.text)


@dataclass(frozen=True)
class Pattern:
    """Matches paths that contain this text, with ``_`` as a single-character wildcard."""

    text: str
    kind: str

    def matches(self, path: Column) -> Column:
        """Return whether the rule matches ``path``, or null if the path is null."""
        if "_" not in self.text:
            return path.contains(self.text)
        # Wildcards need a regex match, so filter out most paths with a substring check first.
        longest_literal = max(self.text.split("_"), key=len)
        escaped = re.sub(r"[%\\]", r"\\\g<0>", self.text)
        return path.contains(longest_literal) & path.like(f"%{escaped}%")


Rule = Prefix | Pattern

# Service URL prefixes and their access kinds, used by the full rebuild.
PREFIX_RULES = (
    Prefix("/gobroker/api/v1", "live_v1"),
    Prefix("/gobroker/api/v2", "live_v2"),
    Prefix("/papertrader/api/v1", "paper_v1"),
    Prefix("/papertrader/api/v2", "paper_v2"),
    Prefix("/apigateway/_tradingview", "tradingview"),
    Prefix("/gobroker/api/_internal/", "internal"),
    Prefix("/gomarkets", "data"),
    Prefix("/gobroker/api/_polygon", "polygon"),
)

# Incremental loads also classify broker API requests.
EXTENDED_PREFIX_RULES = (*PREFIX_RULES, Prefix("/_brokerapi/", "brokerapi"))

# The nightly job's URL patterns and their access kinds, in order of precedence.
PATTERN_RULES = (
    Pattern("/gobroker/api/v1", "live_v1"),
    Pattern("/gobroker/api/v2", "live_v2"),
    Pattern("/papertrader/api/v1", "paper_v1"),
    Pattern("/papertrader/api/v2", "paper_v2"),
    Pattern("/papertrader/api/_internal", "paper_dash"),
    Pattern("/apigateway/_tradingview", "tradingview"),
    Pattern("/papertrader/api/_tradingview/", "tradingview"),
    Pattern("/gobroker/api/_tradingview/", "tradingview"),
    Pattern("/gobroker/api/_ifttt", "ifttt"),
    Pattern("/gobroker/api/_zaam/", "zaam"),
    Pattern("/gobroker/api/_internal/", "internal"),
    Pattern("/gomarkets", "data"),
    Pattern("stream", "data"),
    Pattern("/gobroker/api/_polygon", "polygon"),
    Pattern("/_brokerapi/", "brokerapi"),
    Pattern("_brokerdash/internal", "brokerinternal"),
    Pattern("_internalbrokerapi", "brokerinternal"),
    Pattern("oauth", "oauth"),
)


def classify(rules: Sequence[Rule], path: Column | str = "path") -> Column:
    """Return the first matching rule's kind, or ``other`` if none matches or the path is null."""
    path_col = col(path) if isinstance(path, str) else path
    cases = [when(rule.matches(path_col), rule.kind) for rule in rules]
    return coalesce(*cases, lit(UNCLASSIFIED))


def get_access_kinds(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct access kinds that :func:`classify` can produce, in rule order."""
    return list(dict.fromkeys([*(rule.kind for rule in rules), UNCLASSIFIED]))
