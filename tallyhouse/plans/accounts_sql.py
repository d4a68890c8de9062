"""DuckDB reference queries for :mod:`tallyhouse.plans.accounts`."""

from tallyhouse.jobs.replicate import ACCOUNT_TABLES, USER_TABLES
from tallyhouse.sources.schemas import INPUT_TABLES

REPLICATE_ACCOUNT_SNAPSHOT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           if({data_type == "string"}, coalesce(sum(length({column}::TEXT)), 0), NULL)::BIGINT
               AS text_length
    FROM {table}"""
    for table in ACCOUNT_TABLES
    for column, data_type in INPUT_TABLES[table].items()
)


def _changed_rows(table: str) -> str:
    key, *columns = INPUT_TABLES[table]
    diffs = ", ".join(
        f"if(b.{name} IS DISTINCT FROM a.{name}, '{name}', NULL)" for name in columns
    )
    return f"""
        SELECT '{table}' AS table_name, {key} AS row_id, NULL::TEXT AS owner_id,
               if(b.{key} = a.{key}, nullif(concat_ws(',', {diffs}), ''), NULL) AS changed_columns,
               (b.{key} IS NOT NULL)::BIGINT AS rows_before,
               (a.{key} IS NOT NULL)::BIGINT AS rows_after
        FROM {table} b FULL JOIN {table}_next a USING ({key})"""


DIFF_ACCOUNT_SNAPSHOTS = f"""
    SELECT table_name, row_id, owner_id,
           CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END
               AS change_type,
           changed_columns, rows_before, rows_after
    FROM ({_changed_rows("accounts")} UNION ALL {_changed_rows("access_keys")}
          UNION ALL
          SELECT 'account_owners', account_id, owner_id, NULL,
                 count(*) FILTER (night = 1), count(*) FILTER (night = 2)
          FROM (SELECT *, 1 AS night FROM account_owners
                UNION ALL SELECT *, 2 FROM account_owners_next)
          GROUP BY account_id, owner_id)
    WHERE rows_before <> rows_after OR changed_columns IS NOT NULL"""

EXPIRE_OLD_SNAPSHOTS = " UNION ALL ".join(
    f"""
    SELECT {snapshot_no} AS snapshot_no, '{table.removesuffix("_next")}' AS table_name,
           {snapshot_no != 2} AS is_kept, count(*) AS rows_before,
           count(*) FILTER ({snapshot_no != 2}) AS rows_after
    FROM {table}"""
    for snapshot_no, table_names in enumerate(
        [USER_TABLES, ACCOUNT_TABLES, [f"{name}_next" for name in ACCOUNT_TABLES[:3]]],
        start=1,
    )
    for table in table_names
)

REPLICATE_USER_SNAPSHOT = (
    "SELECT * FROM portal_users FULL JOIN user_correspondents USING (user_id)"
)

AUDIT_SNAPSHOT_INTEGRITY = """
    SELECT * FROM (
        SELECT 'account_without_owner' AS finding, account_id AS subject_id,
               1::BIGINT AS occurrences
        FROM accounts ANTI JOIN (FROM account_owners WHERE owner_id <> '') USING (account_id)
        UNION ALL
        SELECT 'key_without_account', key_id, 1
        FROM access_keys ANTI JOIN accounts USING (account_id)
        UNION ALL
        SELECT 'repeated_link', account_id, count(*) - count(DISTINCT [owner_id])
        FROM account_owners WHERE account_id IS NOT NULL GROUP BY account_id
        UNION ALL
        SELECT 'orphan_balance', account_id, count(*)
        FROM daily_balances ANTI JOIN accounts USING (account_id) GROUP BY account_id
        UNION ALL
        SELECT 'conflicting_balance', account_id, count(*)
        FROM (SELECT account_id FROM daily_balances
              WHERE account_id IS NOT NULL AND asof_date IS NOT NULL
              GROUP BY account_id, asof_date HAVING count(DISTINCT equity) > 1)
        GROUP BY account_id
    ) WHERE occurrences > 0"""

CORRESPONDENT_OVERVIEW = """
    SELECT correspondent,
           (SELECT count(*) FROM accounts a WHERE a.correspondent = f.correspondent)
               AS account_count,
           (SELECT count(DISTINCT account_id) FROM accounts a JOIN daily_balances USING (account_id)
            WHERE a.correspondent = f.correspondent AND equity > 0
              AND asof_date = DATE '2022-05-31') AS funded_accounts,
           (SELECT count(DISTINCT user_id)
            FROM user_correspondents u JOIN portal_users USING (user_id)
            WHERE u.correspondent = f.correspondent) AS user_count,
           (SELECT count(*) FROM access_log r WHERE r.correspondent = f.correspondent)
               AS request_count,
           (SELECT max(ts) FROM access_log r WHERE r.correspondent = f.correspondent)
               AS last_request
    FROM (SELECT correspondent FROM accounts UNION SELECT correspondent FROM user_correspondents
          UNION SELECT correspondent FROM access_log) f
    WHERE correspondent <> ''"""
