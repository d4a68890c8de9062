"""DuckDB reference queries for the exact reports in :mod:`tallyhouse.plans.engagement`."""

from tallyhouse.plans.usage_tables_sql import ACTIVITY_FULL

_WEEK = "date_trunc('week', dt)::DATE"

ACTIVE_OWNER_WEEKS = f"""
    SELECT DISTINCT {_WEEK} AS dt, owner_id FROM ({ACTIVITY_FULL}) WHERE dt < DATE '2022-05-30'"""

FUNDED_OWNER_WEEKS = """
    SELECT DISTINCT date_trunc('week', asof_date)::DATE AS dt, owner_id
    FROM daily_balances JOIN account_owners USING (account_id)
    WHERE equity > 0 AND asof_date >= DATE '2019-01-01'"""

ACTIVE_USER_STICKINESS = f"""
    SELECT dt + age::INT AS dt,
           count(DISTINCT owner_id) FILTER (age < 1) AS users_1d,
           count(DISTINCT owner_id) FILTER (age < 7) AS users_7d,
           count(DISTINCT owner_id) AS users_30d,
           users_1d / users_30d AS stickiness
    FROM (SELECT dt, owner_id, unnest(range(30)) AS age FROM ({ACTIVITY_FULL})
          WHERE access_kind IN ('live_v1', 'live_v2', 'paper_v1', 'paper_v2', 'data'))
    WHERE dt + age::INT < DATE '2022-06-01' GROUP BY 1"""

ROLLING_ACTIVE_USERS = (
    f"SELECT dt, users_30d AS active_users FROM ({ACTIVE_USER_STICKINESS})"
)

DAILY_ACTIVE_BY_KIND = f"""
    SELECT dt,
        count(DISTINCT owner_id) FILTER (access_kind IN ('live_v1', 'live_v2')) AS live_api_users,
        count(DISTINCT owner_id) FILTER (access_kind IN ('paper_v1', 'paper_v2'))
            AS paper_api_users,
        count(DISTINCT owner_id) FILTER (access_kind = 'internal') AS dashboard_users,
        count(DISTINCT owner_id) FILTER (access_kind = 'polygon') AS polygon_users,
        count(DISTINCT owner_id) FILTER (access_kind = 'tradingview') AS tradingview_users,
        count(DISTINCT owner_id) FILTER (access_kind = 'other') AS other_users
    FROM ({ACTIVITY_FULL}) GROUP BY dt"""

DAILY_ACTIVE_LONG = f"""
    SELECT dt, access_kind, count(DISTINCT owner_id) AS active_users
    FROM ({ACTIVITY_FULL}) GROUP BY ALL"""

ACCESS_KIND_OVERLAP = f"""
    WITH used AS (
        SELECT *, count(*) OVER (PARTITION BY month_start, access_kind) AS owners
        FROM (SELECT DISTINCT date_trunc('month', dt)::DATE AS month_start, owner_id, access_kind
              FROM ({ACTIVITY_FULL}))
    )
    SELECT month_start, a.access_kind AS kind_a, b.access_kind AS kind_b,
           a.owners AS owners_a, b.owners AS owners_b, count(*) AS owners_both,
           count(*) / (a.owners + b.owners - count(*)) AS overlap
    FROM used a JOIN used b USING (month_start, owner_id)
    WHERE a.access_kind < b.access_kind GROUP BY 1, 2, 3, 4, 5"""

WEEKLY_ACTIVE_VS_FUNDED = f"""
    SELECT dt,
           count(DISTINCT owner_id) FILTER (side = 'active') AS activity_active,
           count(DISTINCT owner_id) FILTER (side = 'funded') AS db_active,
           count(DISTINCT owner_id) AS total_active
    FROM (SELECT *, 'active' AS side FROM ({ACTIVE_OWNER_WEEKS})
          UNION ALL SELECT *, 'funded' FROM ({FUNDED_OWNER_WEEKS}))
    GROUP BY dt"""

WEEKLY_OWNER_STATUS = f"""
    SELECT dt, owner_id, a.dt IS NOT NULL AS is_active, f.dt IS NOT NULL AS is_funded
    FROM ({ACTIVE_OWNER_WEEKS}) a FULL JOIN ({FUNDED_OWNER_WEEKS}) f USING (dt, owner_id)"""

WEEKLY_RETENTION = f"""
    WITH weeks AS ({ACTIVE_OWNER_WEEKS}),
         members AS (
             SELECT owner_id, min(dt) AS cohort_week,
                    count(*) OVER (PARTITION BY min(dt)) AS cohort_size
             FROM weeks GROUP BY owner_id
         )
    SELECT cohort_week, ((dt - cohort_week) // 7)::INT AS weeks_since, cohort_size,
           count(*) AS active_owners, count(*) / cohort_size AS retention
    FROM weeks JOIN members USING (owner_id) GROUP BY 1, 2, 3"""

WEEKLY_GROWTH = f"""
    WITH weeks AS (
        SELECT *, dt = min(dt) OVER (PARTITION BY owner_id) AS is_first FROM ({ACTIVE_OWNER_WEEKS})
    )
    SELECT dt,
           count(*) FILTER (is_first) AS new_owners,
           count(*) FILTER (is_first IS NOT NULL AND was_active) AS retained_owners,
           count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_owners,
           count(*) FILTER (is_first IS NULL) AS lost_owners
    FROM weeks
    FULL JOIN (SELECT dt + 7 AS dt, owner_id, true AS was_active FROM weeks) USING (dt, owner_id)
    WHERE dt < DATE '2022-05-30' GROUP BY dt"""

PAPER_TO_LIVE_FUNNEL = f"""
    WITH activity AS (SELECT * FROM ({ACTIVITY_FULL}) WHERE owner_id <> ''),
    live AS (SELECT * FROM activity WHERE access_kind IN ('live_v1', 'live_v2')),
    paper AS (
        SELECT owner_id, min(dt) AS paper_on FROM activity
        WHERE access_kind IN ('paper_v1', 'paper_v2') GROUP BY owner_id
    ),
    entered AS (
        SELECT *, (SELECT min(asof_date)
                   FROM daily_balances JOIN account_owners o USING (account_id)
                   WHERE o.owner_id = p.owner_id AND equity > 0 AND asof_date >= paper_on
                  ) AS funded_on
        FROM paper p
        WHERE NOT EXISTS (FROM live WHERE live.owner_id = p.owner_id AND dt <= paper_on)
    ),
    journeys AS (
        SELECT *, (SELECT min(dt) FROM live WHERE live.owner_id = e.owner_id AND dt >= funded_on)
                  AS live_on
        FROM entered e
    )
    SELECT date_trunc('week', paper_on)::DATE AS cohort_week, count(*) AS paper_owners,
           count(funded_on) AS funded_owners, count(live_on) AS live_owners,
           avg(live_on - paper_on) AS mean_days_to_live
    FROM journeys GROUP BY ALL"""

_COMPLETE_BALANCES = "SELECT * FROM daily_balances WHERE COLUMNS(*) IS NOT NULL"

DORMANT_FUNDED_OWNERS = f"""
    WITH latest AS (
        SELECT * FROM ({_COMPLETE_BALANCES}) WHERE asof_date < DATE '2022-06-01'
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY asof_date DESC, equity DESC) = 1
    ),
    seen AS (
        SELECT owner_id, max(dt) AS last_active FROM ({ACTIVITY_FULL})
        WHERE dt < DATE '2022-06-01' GROUP BY owner_id
    )
    SELECT owner_id, count(*) AS funded_accounts, sum(equity) AS total_equity, last_active
    FROM (SELECT DISTINCT * FROM account_owners) JOIN latest USING (account_id)
    LEFT JOIN seen USING (owner_id)
    WHERE owner_id <> '' AND equity > 0 AND coalesce(last_active < DATE '2022-05-02', true)
    GROUP BY ALL"""

WEEKLY_EQUITY_BY_ACTIVITY = f"""
    WITH closing AS (
        SELECT *, date_trunc('week', asof_date)::DATE AS dt FROM ({_COMPLETE_BALANCES})
        WHERE asof_date >= DATE '2019-01-01' AND asof_date < DATE '2022-05-30'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY account_id, dt ORDER BY asof_date DESC, equity DESC
        )
    ),
    active AS (FROM ({ACTIVE_OWNER_WEEKS}) JOIN account_owners USING (owner_id))
    SELECT dt,
           EXISTS (FROM active a WHERE a.account_id = c.account_id AND a.dt = c.dt) AS is_active,
           count(*) AS account_count, sum(equity) AS total_equity
    FROM closing c GROUP BY 1, 2"""
