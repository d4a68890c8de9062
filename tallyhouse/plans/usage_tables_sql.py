"""DuckDB reference queries for :mod:`tallyhouse.plans.usage_tables`."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from tallyhouse.functions.rules import (
    EXTENDED_PREFIX_RULES,
    PATTERN_RULES,
    PREFIX_RULES,
    Prefix,
    Rule,
)


def _kind_case_sql(rules: Sequence[Rule]) -> str:
    branches = [
        (
            f"WHEN starts_with(path, '{rule.text}') THEN '{rule.kind}'"
            if isinstance(rule, Prefix)
            else f"WHEN path LIKE '%{rule.text}%' THEN '{rule.kind}'"
        )
        for rule in rules
    ]
    return f"CASE {' '.join(branches)} ELSE 'other' END"


PREFIX_KIND = _kind_case_sql(PREFIX_RULES)
EXTENDED_KIND = _kind_case_sql(EXTENDED_PREFIX_RULES)
PATTERN_KIND = _kind_case_sql(PATTERN_RULES)
KEY_BODY_PATTERN = r"""'(?s)"\{\\"api_key_id\\":\\"(.+)\\"\}"'"""
RECOVERED_KEY = f"""
    CASE WHEN starts_with(path, '/gobroker/api/_polygon')
         THEN regexp_replace(body, {KEY_BODY_PATTERN}, '\\1') ELSE key_id END"""
LOCAL_DAY = "timezone('America/New_York', timezone('UTC', ts))::DATE"
FIRST_RUN = "log_date <= DATE '2022-04-15'"


def _identified_requests_sql(kind: str, condition: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT ts, path, owner_id, {RECOVERED_KEY} AS key_id, {kind} AS access_kind
        FROM access_log WHERE {condition}
    ) WHERE owner_id <> '' OR key_id <> ''"""


def _key_mapping_sql(categorised_sql: str) -> str:
    return (
        f"SELECT DISTINCT key_id, owner_id FROM ({categorised_sql}) WHERE key_id <> ''"
    )


def _activity_sql(categorised_sql: str, mapping_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT {LOCAL_DAY} AS dt, owner_id, access_kind, count(*) AS request_count
        FROM ({categorised_sql}) GROUP BY ALL
        UNION
        SELECT {LOCAL_DAY}, m.owner_id, access_kind, count(*)
        FROM ({categorised_sql}) c JOIN ({mapping_sql}) m USING (key_id)
        WHERE access_kind IN ('polygon', 'data') GROUP BY ALL
    ) WHERE owner_id IS NOT NULL"""


CATEGORISE_FULL = _identified_requests_sql(PREFIX_KIND, "ts >= TIMESTAMP '2019-01-01'")

IDENTIFIED_REQUESTS = _identified_requests_sql(EXTENDED_KIND, "true")

CATEGORISE_INCREMENTAL = f"""
    WITH first_run AS ({_identified_requests_sql(EXTENDED_KIND, f"ts IS NOT NULL AND {FIRST_RUN}")})
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM ({IDENTIFIED_REQUESTS})
    WHERE ts > (SELECT coalesce(max(ts), '-infinity') FROM first_run)"""

CATEGORISE_BY_PATTERN = f"""
    SELECT ts, path, owner_id, {RECOVERED_KEY} AS key_id, {PATTERN_KIND} AS access_kind
    FROM access_log WHERE ts > TIMESTAMP '2022-03-14'"""

CATEGORISE_AND_COUNT = f"""
    WITH recent AS (SELECT * FROM access_log WHERE ts > TIMESTAMP '2022-03-14')
    SELECT ts::DATE AS dt, owner_id, {PATTERN_KIND} AS access_kind, count(*) AS request_count
    FROM recent
    WHERE {FIRST_RUN} OR ts > (SELECT coalesce(max(ts), '-infinity') FROM recent WHERE {FIRST_RUN})
    GROUP BY ALL"""

OWNER_KIND_DAILY = f"""
    SELECT ts::DATE AS dt, owner_id, access_kind, count(*) AS request_count
    FROM ({CATEGORISE_BY_PATTERN}) GROUP BY ALL"""

RECLASSIFY_HISTORY = f"""
    SELECT dt, new_kind AS access_kind, count(*) AS request_count,
           count(*) FILTER (new_kind <> old_kind) AS changed_count
    FROM (SELECT ts::DATE AS dt, access_kind AS old_kind, {PATTERN_KIND} AS new_kind
          FROM ({CATEGORISE_FULL}))
    GROUP BY ALL"""

BUILD_KEY_MAPPING = _key_mapping_sql(CATEGORISE_FULL)

MERGE_KEY_MAPPING = f"""
    SELECT key_id, owner_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS request_count
    FROM ({CATEGORISE_FULL}) WHERE key_id <> '' GROUP BY ALL"""

OWNER_ACCESS_SUMMARY = f"""
    SELECT coalesce(c.owner_id, m.owner_id) AS owner_id, ts::DATE AS dt, access_kind,
           count(*) AS request_count
    FROM ({CATEGORISE_FULL}) c LEFT JOIN ({BUILD_KEY_MAPPING}) m USING (key_id)
    WHERE access_kind <> 'other' GROUP BY ALL"""

KEY_KIND_DAILY = f"""
    SELECT {LOCAL_DAY} AS dt, key_id, access_kind, count(*) AS request_count
    FROM ({CATEGORISE_FULL}) WHERE key_id <> '' AND access_kind IN ('polygon', 'data')
    GROUP BY ALL"""

ACTIVITY_BY_SOURCE = f"""
    SELECT dt, owner_id, access_kind, coalesce(own.n, 0) AS direct_count,
           coalesce(keyed.n, 0)::BIGINT AS attributed_count
    FROM (SELECT {LOCAL_DAY} AS dt, owner_id, access_kind, count(*) AS n
          FROM ({CATEGORISE_FULL}) GROUP BY ALL) own
    FULL JOIN (SELECT dt, owner_id, access_kind, sum(request_count) AS n
               FROM ({KEY_KIND_DAILY}) JOIN ({BUILD_KEY_MAPPING}) USING (key_id) GROUP BY ALL) keyed
        USING (dt, owner_id, access_kind)
    WHERE owner_id IS NOT NULL"""

ACTIVITY_FULL = _activity_sql(CATEGORISE_FULL, BUILD_KEY_MAPPING)

MERGE_LATE_ACTIVITY = ACTIVITY_FULL

_HISTORY = _identified_requests_sql(
    PREFIX_KIND, f"ts >= TIMESTAMP '2019-01-01' AND {FIRST_RUN}"
)
ACTIVITY_INCREMENTAL = f"""
    WITH stored AS ({_activity_sql(_HISTORY, _key_mapping_sql(_HISTORY))}),
         boundary AS (SELECT coalesce(max(dt), '-infinity') FROM stored)
    SELECT * FROM stored WHERE dt < (FROM boundary)
    UNION ALL
    SELECT * FROM ({_activity_sql(CATEGORISE_INCREMENTAL, _key_mapping_sql(_HISTORY))})
    WHERE dt >= (FROM boundary)"""

_NORMALISED_OWNER_ID = (
    f"translate(trim(owner_id, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)

ERASE_DEPARTED_OWNERS = f"""
    WITH departed AS (
        SELECT {_NORMALISED_OWNER_ID} AS id FROM account_owners WHERE trim(owner_id, ' ') <> ''
        EXCEPT SELECT {_NORMALISED_OWNER_ID} FROM account_owners_next)
    SELECT table_name, dt, count(id) AS removed_count, count(*) - count(id) AS kept_count
    FROM (SELECT 'categorise_full' AS table_name, ts::DATE AS dt, owner_id FROM ({CATEGORISE_FULL})
          UNION ALL SELECT 'build_key_mapping', NULL, owner_id FROM ({BUILD_KEY_MAPPING})
          UNION ALL SELECT 'activity_full', dt, owner_id FROM ({ACTIVITY_FULL}))
    LEFT JOIN departed ON id = {_NORMALISED_OWNER_ID}
    GROUP BY table_name, dt"""
