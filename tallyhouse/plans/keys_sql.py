"""DuckDB reference queries for the exact reports in :mod:`tallyhouse.plans.keys`.

These use pairwise row comparisons and are intended for small tables only.
"""

from tallyhouse.plans.engagement_sql import ACTIVE_OWNER_WEEKS
from tallyhouse.plans.usage_tables_sql import CATEGORISE_FULL, RECOVERED_KEY

KEY_OWNER_HISTORY = """
    WITH sightings AS (
        SELECT key_id, ts, min(owner_id) AS owner_id FROM access_log
        WHERE ts IS NOT NULL AND key_id <> '' AND owner_id <> '' GROUP BY ALL
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY ts)
                  - row_number() OVER (PARTITION BY key_id, owner_id ORDER BY ts) AS run
        FROM sightings
    )
    SELECT key_id, min(ts) AS valid_from,
           lead(min(ts)) OVER (PARTITION BY key_id ORDER BY min(ts)) AS valid_to,
           owner_id, count(*) AS sighting_count
    FROM runs GROUP BY key_id, owner_id, run"""

ATTRIBUTE_TO_LATEST_OWNER = f"""
    WITH categorised AS ({CATEGORISE_FULL}),
    sightings AS (
        SELECT key_id, ts, min(owner_id) AS owner_id FROM categorised
        WHERE owner_id <> '' GROUP BY ALL
    )
    SELECT c.ts, c.key_id, c.access_kind, s.owner_id AS resolved_owner, s.ts AS owner_seen_at
    FROM categorised c ASOF LEFT JOIN sightings s ON c.key_id = s.key_id AND c.ts >= s.ts
    WHERE coalesce(c.owner_id, '') = ''"""

KEY_RATE_PEAKS = """
    SELECT key_id, count(*) AS request_count, max(n) AS peak_requests,
           first(ts ORDER BY n DESC, ts) AS peak_at
    FROM (SELECT key_id, ts, count(*) OVER (PARTITION BY key_id ORDER BY epoch_us(ts)
                                            RANGE 59999999 PRECEDING) AS n
          FROM access_log WHERE ts IS NOT NULL AND key_id <> '')
    GROUP BY key_id"""

AUDIT_KEY_USE = """
    SELECT r.key_id, k.key_id IS NOT NULL AS is_issued, count(*) AS request_count,
           count(*) FILTER (ts > revoked_at) AS revoked_requests,
           count(*) FILTER (k.key_id IS NOT NULL AND r.owner_id <> '' AND o.owner_id IS NULL)
               AS foreign_requests
    FROM access_log r LEFT JOIN access_keys k ON r.key_id = k.key_id
    LEFT JOIN (SELECT DISTINCT * FROM account_owners) o
        ON o.account_id = k.account_id AND o.owner_id = r.owner_id
    WHERE r.key_id <> '' GROUP BY 1, 2
    HAVING NOT is_issued OR revoked_requests > 0 OR foreign_requests > 0"""

UNUSED_KEYS = f"""
    WITH uses AS (
        SELECT key_id, ts FROM access_log UNION ALL SELECT {RECOVERED_KEY}, ts FROM access_log
    )
    SELECT key_id, account_id, created_at, max(ts) FILTER (ts < '2022-06-01') AS last_used
    FROM access_keys LEFT JOIN uses USING (key_id)
    WHERE revoked_at IS NULL AND created_at < '2022-05-02'
    GROUP BY ALL HAVING coalesce(last_used < '2022-05-02', true)"""

OWNER_ID_VARIANTS = r"""
    SELECT logged.owner_id, min(o.owner_id) AS registered_id, request_count
    FROM (SELECT owner_id, count(*) AS request_count
          FROM access_log ANTI JOIN account_owners USING (owner_id) GROUP BY ALL) logged
    JOIN account_owners o ON o.owner_id <> ''
        AND lower(trim(o.owner_id, E' \t\r\n')) = lower(trim(logged.owner_id, E' \t\r\n'))
    GROUP BY ALL"""

_LINKS = """
    key_users AS (SELECT DISTINCT key_id, owner_id FROM access_log WHERE key_id <> ''),
    links AS (
        SELECT * FROM (
            SELECT x.owner_id AS a, y.owner_id AS b FROM key_users x JOIN key_users y USING (key_id)
            UNION
            SELECT x.owner_id, y.owner_id
            FROM account_owners x JOIN account_owners y USING (account_id) WHERE account_id <> ''
        ) WHERE a <> '' AND b <> '' AND a <> b
    )"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE {_LINKS},
    reach(owner_id, other) AS (
        SELECT owner_id, owner_id
        FROM (SELECT owner_id FROM access_log UNION SELECT owner_id FROM account_owners)
        WHERE owner_id <> ''
        UNION
        SELECT owner_id, b FROM reach JOIN links ON a = other
    )
    SELECT owner_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL"""

WEEKLY_ACTIVE_CLUSTERS = f"""
    SELECT dt, sum(n)::BIGINT AS active_owners, count(*) AS active_clusters,
           max(n) AS largest_cluster
    FROM (SELECT dt, cluster_id, count(*) AS n
          FROM ({ACTIVE_OWNER_WEEKS}) JOIN ({IDENTITY_CLUSTERS}) USING (owner_id) GROUP BY ALL)
    GROUP BY dt"""

REVOKED_KEY_EXPOSURE = f"""
    WITH RECURSIVE {_LINKS},
    reach(owner_id, hops, nearest_source) USING KEY (owner_id) AS (
        SELECT DISTINCT owner_id, 0, owner_id FROM access_log JOIN access_keys USING (key_id)
        WHERE ts > revoked_at AND owner_id <> ''
        UNION ALL
        SELECT b, min(hops) + 1, min(nearest_source) FROM reach JOIN links ON a = owner_id
        WHERE b NOT IN (SELECT owner_id FROM recurring.reach) GROUP BY b
    )
    FROM reach"""
