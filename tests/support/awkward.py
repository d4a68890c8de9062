"""Small edge-case input tables with ties, nulls, duplicates, boundary times and malformed text.

All ids, keys, names and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.functions.rules import PATTERN_RULES
from tallyhouse.sources.schemas import AMOUNT_TYPE, INPUT_TABLES, Columns

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(38, 10),
}

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
OWNERS = [*(f"o{n}" for n in range(40)), "O1", " o1", "\uffee", "\U0001f600"]
ACCOUNTS = [f"a{n}" for n in range(30)]
CORRESPONDENTS = [None, "", "ACME", "acme", "ZED"]
PATHS = [
    *(f"{rule.text}/x" for rule in PATTERN_RULES),
    *["/gomarkets/bars", "/gobroker/api/_polygon/auth", "/papertrader/api/v2/orders"]
    * 4,
    "/gobroker/api/_polygon/stream",
    "/xbrokerapi/accounts",
    "/\U0001f600brokerapi/",
    "/proxy/gobroker/api/v1/orders",
    "/GOMARKETS/bars",
    "/jobs/12/34",
    "/jobs/12\n",
    "7//0A1B2C3D-0000-4000-8000-00000000abcd/",
    "/jobs/١٢",
    "",
    None,
]
BOUNDARY_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(1970, 1, 1),
    datetime(2018, 12, 31, 23, 59, 59, 999999),
    datetime(2019, 1, 1),
    datetime(2022, 3, 13, 4, 59, 59),
    datetime(2022, 3, 14),
    datetime(2022, 3, 14, 0, 0, 0, 1),
    datetime(2022, 3, 14, 4),
    datetime(2022, 5, 30, 3, 59, 59),
    datetime(2022, 5, 30, 4),
    datetime(2022, 6, 20),
]
ELAPSED_TEXTS = [None, "", "12ms", "-1", "NaN", "7\n", "0", "007.0"]
REQUEST_GAPS_SECONDS = [
    0,
    0,
    0.000001,
    1,
    59.999999,
    60,
    900,
    1799.999999,
    1800,
    3600,
    20_000,
]

FILE_NAMES = [
    "gateway-{}.gz",
    "edge 100%+1-{}.gz",
    "part[1]-{}.gz",
    "_b{}.gz",
    ".c{}.gz",
    "h-10:00-{}.gz",
    "no-suffix-é-{}",
]
TIMESTAMP_TEXTS = [
    "2022-05-16T10:00:00.123Z",
    "2022-05-17 23:59:59.999999-04:00",
    "2022-05-18T00:00:00+09:00",
    "2022-05-19",
    "2031-01-01 00:00:00",
    "",
]
DOCUMENTS = [
    '{"path":"/_brokerapi/a","method":"POST","elapsed":1.50,"body":"","acc_id":"a1"}',
    '{"path":"/x","path":"/_brokerapi/b","body":null,"correspondent":"ACME","elapsed":"12ms"}',
    '{"path":"\\/_brokerapi\\u00fc","body":{"z":[1.0,2e2,-3.5E-7],"a":"1e5,"},"elapsed":1.2e1}',
    ' { "path" : ["brokerapi"] , "env" : true , "query" : {"b":null} , "Path" : 1 } ',
    '{"path":"/_BrokerAPI/c","owner_id":"o1","":0}',
    '{"path":"/gobroker/api/v2/orders","owner_id":"o2","key_id":"K2","body":"a\\tb\\\\"}',
    '{"path":"/gobroker/api/_polygon/auth","body":"{\\"api_key_id\\":\\"K2\\"}"}',
    '\x10{"path":\t"/_brokerapi/wrapped"}\x10',
    '{"path":"/_brokerapi/big","elapsed":1e40,"query":[1e-40,1e400],"body":'
    + "12" * 21
    + "}",
    '{"path":"/_brokerapi/names","body":{"\U0001f600":1,"\uff21":2},"env":null,"query":"\uff21"}',
    "{}",
    '"brokerapi"',
    '[{"path":"/_brokerapi/"}]',
    "null",
    "1E3",
    "",
]
MALFORMED_LINES = [
    "no tabs at all",
    "2022-05-16\t{}",
    "2022-05-16\t\x10a\tb\x10",
    "2022-05-16\tk\t{}\t",
    "\u00a0",
    *(
        f"{text}\tk\t{{}}"
        for text in [
            "2022",
            "2022-02-30",
            "2022-5-16",
            " 2022-05-16",
            "2022-05-16Z",
            "2022-05-16 10:00",
            "2022-05-16T25:00:00",
            "2022-05-16T10:00:60",
            "2022-05-16T10:00:00.1234567",
            "2022-05-16T10:00:00+0900",
            "0000-01-01",
        ]
    ),
    *(
        f"2022-05-16\tk\t{text}"
        for text in [
            '{"a":',
            "{'a':1}",
            "{} x",
            "{}{}",
            "[1]]",
            "1,2",
            "NaN",
            "[01e1]",
            "[1e]",
        ]
    ),
    "2022-05-16\tk\t ",
]

EDGE_CASE_ELEMENTS = [
    "3",
    "null",
    '"AA"',
    "[]",
    '{"t":"AA"}',
    '{"T":7}',
    '{"T":""}',
    '{"T":"aa","o":"x"}',
    '{"T":"AA\\n"}',
    '{"T":"x","T":"DUP","o":"x","o":1,"h":2,"l":1,"c":1,"v":1}',
    '{"T":".","o":1.2e+07,"h":9e-05,"l":-1.00000000005,"c":1.2345678901234567891e15,"v":1e-60}',
    '{"T":"LONG","o":123456789012.123456789012345678901234567891,"h":1e-400,"l":0e400,'
    + f'"c":-{"9" * 28}.12345678905,"v":{"1234567891" * 12}e-110}}',
]
INVALID_NUMBERS = [
    '"1.5"',
    "null",
    "true",
    "[1]",
    "1e28",
    "1e999",
    f"{'9' * 28}.{'9' * 11}",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    '{"results":null}',
    '{"results":[]}',
    '{"Results":[1]}',
    '{"results":{}}',
    '{"results":"[]"}',
    '{"results":[]} trailing',
    '{"results":[{"T":"AA","o":1',
    '{"results":5,"results":[]}',
]


def create_arrow_table(columns: Columns, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables to ``output_dir``. Any missing from ``tables`` are written empty."""
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_api_key_body(key_id: str) -> str:
    return json.dumps(json.dumps({"api_key_id": key_id}, separators=(",", ":")))


def _generate_date(rng: Random, start_date: date, num_days: int) -> date:
    return start_date + timedelta(days=rng.randrange(num_days))


def _generate_request(rng: Random, owner_index: int, ts: datetime | None) -> tuple:
    choice = rng.choice
    # Shared keys link owners into chains of seven, and some keys never appear with an owner.
    key = f"K{owner_index - choice([0, 0, 0, 1]) * bool(owner_index % 7)}"
    owner = choice([OWNERS[owner_index]] * 4 + [None, None, ""])
    unknown_key = None if owner else "STRAY"
    body = choice(
        [build_api_key_body(key)] * 3
        + [None, '""', f"[{build_api_key_body(key)}]", build_api_key_body("")]
    )
    delay = timedelta(days=choice([0] * 8 + [1, 1, 2, 30]))
    log_date = (
        min(max(ts.date() + delay, date(2022, 2, 1)), date(2022, 6, 1)) if ts else None
    )
    return (
        ts,
        choice(PATHS),
        owner,
        choice([key] * 4 + [None, "", unknown_key]),
        body,
        choice([None, "", "a1"]),
        choice([None, "GET", "GET", "POST"]),
        choice([None, ""]),
        choice([*ELAPSED_TEXTS, f"{rng.uniform(99, 103):.2f}"]),
        choice(CORRESPONDENTS),
        "production",
        log_date or date(2022, 4, 1),
    )


def _generate_access_log(rng: Random) -> list[tuple]:
    rows = [
        _generate_request(rng, owner_index, ts)
        for ts in BOUNDARY_TIMES
        for owner_index in (1, 1, 1, 2)
    ]
    for _ in range(260):
        owner_index = rng.choice(
            [1, rng.randrange(len(OWNERS)), rng.randrange(len(OWNERS))]
        )
        ts = datetime(2022, 2, 1) + timedelta(
            hours=rng.randrange(121 * 24), seconds=-30
        )
        for _ in range(rng.randrange(1, 12)):
            ts += timedelta(seconds=rng.choice(REQUEST_GAPS_SECONDS))
            rows.append(_generate_request(rng, owner_index, ts))
    for burst_start in (datetime(2022, 3, 31, 23, 59), datetime(2022, 6, 1, 23, 59)):
        rows += [
            _generate_request(rng, 1, burst_start + timedelta(seconds=n / 2))
            for n in range(110)
        ]
    for *request, log_date in rng.sample(rows, 100):
        rows.append((*request, log_date + timedelta(days=rng.choice([0, 1, 45]))))
    return rows


def _generate_log_lines(rng: Random) -> list[tuple]:
    def generate_valid_line() -> str:
        kind = rng.choice(["httplog", "", "\x10http\tedge\x10"])
        line = f"{rng.choice(TIMESTAMP_TEXTS)}\t{kind}\t{rng.choice(DOCUMENTS)}"
        return rng.choice([line] * 8 + ["", " \t\t "])

    rows = []
    for file_index, malformed_lines in enumerate(
        [*([line] for line in MALFORMED_LINES), *[[]] * 40]
    ):
        lines = [
            generate_valid_line() for _ in range(rng.randrange(1, 12))
        ] + malformed_lines * (file_index % 2 + 1)
        rng.shuffle(lines)
        partition_dir = (
            f"event_logs/2022/05/{rng.choice([14, 16, 17, 18, 24, 25, 27, 28])}"
        )
        file_key = f"{partition_dir}/{FILE_NAMES[file_index % len(FILE_NAMES)].format(file_index)}"
        file_keys = (
            [file_key, f"{file_key}.again"] if file_index in (40, 41) else [file_key]
        )
        rows += [
            (key, line_no, line)
            for key in file_keys
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows


def _generate_payload(rng: Random) -> str | None:
    def generate_element() -> str:
        values = [rng.choice(["1", "2.50", "3e0"]) for _ in range(5)]
        if rng.random() < 0.05:
            values[rng.randrange(5)] = rng.choice(INVALID_NUMBERS)
        fields = ",".join(f'"{name}":{value}' for name, value in zip("ohlcv", values))
        bar = (
            f'{{"T":"{rng.choice(["AA", "AA.B", "CC", "DD", "NEW"])}","t":1,{fields}}}'
        )
        return bar if rng.random() < 0.7 else rng.choice(EDGE_CASE_ELEMENTS)

    return f'{{"results":[{",".join(generate_element() for _ in range(rng.randrange(1, 6)))}]}}'


def _generate_bar_responses(rng: Random) -> list[tuple]:
    payloads = [*EDGE_CASE_PAYLOADS, *(_generate_payload(rng) for _ in range(110))]
    statuses = [200] * (len(payloads) - 4) + [None, 429, 500, 204]
    response_ids = rng.sample(range(1000), len(payloads))
    return [
        (
            response_id,
            datetime(2022, 5, 13, rng.choice([19, 20, 21])),
            rng.choice(
                [date(2022, 3, 17), *(date(2022, 5, day) for day in range(9, 15))]
            ),
            status,
            payload,
        )
        for response_id, status, payload in zip(response_ids, statuses, payloads)
    ]


def _generate_amount(rng: Random) -> Decimal | None:
    edge_cases = [None, Decimal(0), Decimal(-1), Decimal("0.0000000001")]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.12
        else Decimal(rng.randrange(2, 9)) / 2
    )


def _generate_stored_bars(rng: Random) -> list[tuple]:
    rows = [
        (
            _generate_date(rng, date(2022, 3, 14), 60),
            rng.choice(["AA", "AA", "AA.B", "CC", "cc "]),
            *(_generate_amount(rng) for _ in range(5)),
        )
        for _ in range(220)
    ]
    return rows + rng.sample(rows, 30)


def _generate_next_snapshot(
    tables: Mapping[str, list[tuple]],
) -> dict[str, list[tuple]]:
    """Return the next snapshot of the account tables, with deletes, inserts and small updates."""

    def perturb(row: tuple, column_index: int) -> tuple:
        value = row[column_index]
        if isinstance(value, datetime):
            value += timedelta(microseconds=1)
        elif isinstance(value, str):
            value = value.swapcase() or None
        return (*row[:column_index], value, *row[column_index + 1 :])

    return {
        **{
            f"{name}_next": [
                perturb(perturb(row, n % len(row)), n // 4 % len(row))
                for n, row in enumerate(tables[name][2:])
            ]
            for name in ("accounts", "access_keys")
        },
        "account_owners_next": [
            ("a0", " O0"),
            *tables["account_owners"][4:-2],
            ("a9", "o9"),
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice
    created_at = datetime(2021, 9, 26, 3, 0, 0, 123456)
    revoked_at = datetime(2022, 3, 14)
    text_values = [None, "", "public.users\t\\N\n", "e\u0301 \U0001f600 "]
    account_ids = [*ACCOUNTS, None, "", "gone"]
    account_owners = [
        *zip(ACCOUNTS[:-3], OWNERS),
        ("a3", "o3"),
        ("K5", "o39"),
        ("a4", None),
        ("a4", None),
    ]
    account_owners += [
        (choice(account_ids), choice([*OWNERS, "", "silent"])) for _ in range(5)
    ]
    account_owners += [("a6", ""), ("", "o8"), ("", "o30"), (None, "o9")]
    balance_dates = [
        None,
        date(2018, 12, 31),
        date(2019, 1, 1),
        date(2022, 5, 31),
        date(2022, 6, 1),
    ]
    balance_dates += [_generate_date(rng, date(2022, 2, 1), 120) for _ in range(25)]
    tables = {
        "access_log": _generate_access_log(rng),
        "log_lines": _generate_log_lines(rng),
        "ingest_checkpoint": [(None, None), (datetime(2022, 5, 26), date(2022, 5, 15))]
        * 2,
        "bar_responses": _generate_bar_responses(rng),
        "stored_bars": _generate_stored_bars(rng),
        "daily_balances": [
            (
                choice(account_ids),
                choice(balance_dates),
                choice([Decimal(0), _generate_amount(rng)]),
            )
            for _ in range(500)
        ],
        "accounts": [
            (
                account,
                number,
                choice(CORRESPONDENTS),
                "ACTIVE",
                choice([None, True]),
                created_at,
                choice(text_values),
            )
            for number, account in enumerate(ACCOUNTS)
        ],
        "account_owners": account_owners,
        "access_keys": [
            (
                f"K{n}",
                choice([f"a{n}"] * 3 + [None]),
                created_at,
                None if n % 9 else revoked_at,
            )
            for n in range(36)
        ],
        "portal_users": [
            (
                f"u{n}",
                f"User{n}@Example.test",
                choice(text_values),
                choice([None, "admin"]),
                created_at,
                None,
            )
            for n in range(8)
        ],
        "user_correspondents": [
            (choice([None, "u1", "u2", "u99"]), choice(CORRESPONDENTS))
            for _ in range(20)
        ],
    }
    return tables | _generate_next_snapshot(tables)
