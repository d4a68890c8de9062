"""DuckDB reference queries for the exact results of :mod:`tallyhouse.plans.operations`."""

from tallyhouse.functions.rules import PATTERN_RULES
from tallyhouse.plans.usage_tables_sql import (
    ACTIVITY_FULL,
    CATEGORISE_BY_PATTERN,
    CATEGORISE_FULL,
    EXTENDED_KIND,
    KEY_BODY_PATTERN,
    LOCAL_DAY,
    OWNER_ACCESS_SUMMARY,
    PATTERN_KIND,
    PREFIX_KIND,
    RECOVERED_KEY,
)

ROUTE = """
    array_to_string(list_transform(string_split(path, '/'), lambda segment: if(
        regexp_full_match(segment, '[0-9]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'),
        ':id', segment)), '/')"""
USABLE_ELAPSED = "regexp_full_match(elapsed, '[0-9]{1,9}([.][0-9]+)?')"

COMPARE_RULE_SETS = f"""
    SELECT {PREFIX_KIND} AS prefix_kind, {EXTENDED_KIND} AS extended_kind,
           {PATTERN_KIND} AS pattern_kind, count(*) AS request_count,
           count(DISTINCT path) AS path_count, min(path) AS example_path
    FROM access_log GROUP BY ALL"""

_RULE_ROWS = ", ".join(
    f"({rule_no}, '{rule.text}', '{rule.kind}')"
    for rule_no, rule in enumerate(PATTERN_RULES, 1)
)
RULE_HIT_COUNTS = f"""
    WITH rules(rule_no, fragment, access_kind) AS (VALUES {_RULE_ROWS}),
    hits AS (
        SELECT rule_no, rule_no = min(rule_no) OVER (PARTITION BY path) AS won,
               NOT contains(path, fragment) AS by_wildcard
        FROM access_log JOIN rules ON path LIKE '%' || fragment || '%'
    )
    SELECT rule_no, access_kind, count(won) AS matched_count, count(*) FILTER (won) AS won_count,
           count(*) FILTER (by_wildcard) AS wildcard_count
    FROM rules LEFT JOIN hits USING (rule_no) GROUP BY ALL"""

TOP_UNCLASSIFIED_ROUTES = f"""
    SELECT row_number() OVER (ORDER BY request_count DESC, route)::INT AS route_rank, *
    FROM (SELECT {ROUTE} AS route, count(*) AS request_count,
                 count(DISTINCT nullif(owner_id, '')) AS owner_count
          FROM access_log WHERE path IS NOT NULL AND {PATTERN_KIND} = 'other' GROUP BY 1)
    QUALIFY route_rank <= 50"""

AUDIT_KEY_RECOVERY = f"""
    SELECT log_date,
           CASE WHEN body IS NULL THEN 'no_body'
                WHEN NOT regexp_matches(body, {KEY_BODY_PATTERN}) THEN 'unmatched'
                WHEN regexp_full_match(recovered, '[A-Za-z0-9]*') THEN 'clean'
                ELSE 'polluted' END AS outcome,
           count(*) AS request_count, count(DISTINCT recovered) AS key_count,
           count(*) FILTER (key_id <> '' AND key_id IS DISTINCT FROM recovered) AS overwritten_count
    FROM (SELECT *, {RECOVERED_KEY} AS recovered FROM access_log)
    WHERE starts_with(path, '/gobroker/api/_polygon') GROUP BY ALL"""

RECONCILE_ATTRIBUTION = f"""
    WITH summary AS ({OWNER_ACCESS_SUMMARY}), activity AS ({ACTIVITY_FULL})
    SELECT *, summary_total / request_count AS summary_ratio,
           activity_total / request_count AS activity_ratio
    FROM (
        SELECT access_kind, count(*) AS request_count,
               count(*) FILTER (owner_id IS NULL) AS ownerless_count,
               (SELECT coalesce(sum(s.request_count), 0) FROM summary s
                WHERE s.access_kind = c.access_kind)::BIGINT AS summary_total,
               (SELECT coalesce(sum(a.request_count), 0) FROM activity a
                WHERE a.access_kind = c.access_kind)::BIGINT AS activity_total
        FROM ({CATEGORISE_FULL}) c GROUP BY access_kind
    )"""

REPORT_LATE_REQUESTS = """
    WITH marks AS (
        SELECT log_date,
               (SELECT max(ts) FROM access_log a WHERE a.log_date < d.log_date) AS high_water_mark
        FROM (SELECT DISTINCT log_date FROM access_log) d
    ),
    requests AS (SELECT * EXCLUDE log_date, min(log_date) AS first_day FROM access_log GROUP BY ALL)
    SELECT log_date, count(*) AS delivered_count, count(*) - count(ts) AS undated_count,
           count(*) FILTER (ts::DATE < log_date) AS late_count, high_water_mark,
           count(*) FILTER (ts <= high_water_mark) AS missed_count,
           count(*) - (SELECT count(*) FROM requests WHERE first_day = log_date) AS repeated_count
    FROM access_log JOIN marks USING (log_date) GROUP BY log_date, high_water_mark"""

TRAFFIC_ANOMALIES = f"""
    WITH counts AS (
        SELECT ts::DATE AS dt, access_kind, count(*) AS n FROM ({CATEGORISE_FULL}) GROUP BY ALL
    ),
    grid AS (
        SELECT access_kind, DATE '2022-02-01' + unnest(range(120))::INT AS dt
        FROM (SELECT DISTINCT access_kind FROM counts)
    )
    SELECT dt, access_kind, coalesce(n, 0) AS request_count,
           median(coalesce(n, 0)) OVER (PARTITION BY access_kind, dayofweek(dt) ORDER BY dt
                                        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline,
           CASE WHEN request_count > 1.5 * baseline THEN 'spike'
                WHEN request_count < baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
    FROM grid LEFT JOIN counts USING (dt, access_kind) QUALIFY dt >= DATE '2022-03-01'"""

MONTHLY_USAGE_TOTALS = f"""
    SELECT date_trunc('month', ts)::DATE AS month_start, access_kind, count(*) AS request_count,
           count(DISTINCT nullif(owner_id, '')) AS owner_count,
           count(DISTINCT nullif(key_id, '')) AS key_count
    FROM ({CATEGORISE_BY_PATTERN}) GROUP BY CUBE (1, 2) HAVING count(*) > 0"""

TOP_OWNERS_WEEKLY = f"""
    SELECT dt, access_kind,
           row_number() OVER (week ORDER BY request_count DESC, owner_id)::INT AS owner_rank,
           owner_id, request_count, request_count / sum(request_count) OVER week AS request_share
    FROM (SELECT date_trunc('week', {LOCAL_DAY})::DATE AS dt, access_kind, owner_id,
                 count(*) AS request_count
          FROM ({CATEGORISE_FULL}) WHERE owner_id <> '' GROUP BY ALL)
    WINDOW week AS (PARTITION BY dt, access_kind) QUALIFY owner_rank <= 10"""

OWNER_SESSIONS = """
    WITH marked AS (
        SELECT owner_id, ts, path,
               ts >= lag(ts) OVER (PARTITION BY owner_id ORDER BY ts) + INTERVAL 30 MINUTES AS opens
        FROM access_log WHERE ts IS NOT NULL AND owner_id <> ''
    )
    SELECT owner_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS request_count,
           count(DISTINCT path) AS path_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY owner_id ORDER BY ts) AS visit
          FROM marked)
    GROUP BY owner_id, visit"""

ROUTE_LATENCY = f"""
    SELECT route, method, n AS request_count, times[(n * 50 + 99) // 100] AS p50_ms,
           times[(n * 95 + 99) // 100] AS p95_ms, times[(n * 99 + 99) // 100] AS p99_ms,
           times[n] AS max_ms
    FROM (SELECT {ROUTE} AS route, method, count(*) AS n, list_sort(list(elapsed::DOUBLE)) AS times
          FROM access_log WHERE path IS NOT NULL AND {USABLE_ELAPSED} GROUP BY 1, 2)"""
