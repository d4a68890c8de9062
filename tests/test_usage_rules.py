"""Test request classification, API key extraction, owner attribution and date handling."""

from datetime import date, datetime, timedelta
from itertools import product

from tallyhouse.functions import dates
from tallyhouse.functions.rules import Pattern, classify
from tallyhouse.functions.text import fingerprint
from tallyhouse.operators import active_users, attribution
from tallyhouse.operators.categorise import categorise, categorise_history
from tallyhouse.operators.rule_audit import RULE_SETS
from tests.support.awkward import build_api_key_body
from tests.support.compare import assert_rows
from tests.support.frames import create_df, create_requests_df

ACTIVITY = {"dt": "date", "owner_id": "string", "access_kind": "string"}

# Each case is a path and its expected access kind under the prefix, extended prefix and pattern rules.
ACCESS_KIND_CASES = [
    ("/gobroker/api/v1/orders", "live_v1", "live_v1", "live_v1"),
    ("/gobroker/api/v2/stream", "live_v2", "live_v2", "live_v2"),
    ("/papertrader/api/v1/orders", "paper_v1", "paper_v1", "paper_v1"),
    ("/papertrader/api/v2/account", "paper_v2", "paper_v2", "paper_v2"),
    ("/papertrader/api/_internal/home", "other", "other", "paper_dash"),
    ("/apigateway/_tradingview/quotes", "tradingview", "tradingview", "tradingview"),
    ("/papertrader/api/_tradingview/state", "other", "other", "tradingview"),
    ("/gobroker/api/_tradingview/state", "other", "other", "tradingview"),
    ("/gobroker/api/_ifttt/run", "other", "other", "ifttt"),
    ("/gobroker/api/_zaam/run", "other", "other", "zaam"),
    ("/gobroker/api/_internal/home", "internal", "internal", "internal"),
    ("/gomarkets/bars", "data", "data", "data"),
    ("/gobroker/api/_polygon/stream", "polygon", "polygon", "data"),
    ("/gobroker/api/_polygon/auth", "polygon", "polygon", "polygon"),
    ("/_brokerapi/accounts", "other", "brokerapi", "brokerapi"),
    ("/_brokerdash/internal/users", "other", "other", "brokerinternal"),
    ("/_internalbrokerapi/jobs", "other", "other", "brokerinternal"),
    ("/oauth/token", "other", "other", "oauth"),
    ("/xbrokerapi/accounts", "other", "other", "brokerapi"),
    ("/\nbrokerapi/accounts", "other", "other", "brokerapi"),
    ("/proxy/gobroker/api/v1/orders", "other", "other", "live_v1"),
    ("/gobroker/api/_internal", "other", "other", "other"),
    ("/GOMARKETS/bars", "other", "other", "other"),
    (None, "other", "other", "other"),
]


def january_date(day: int) -> date:
    return date(2024, 1, 1) + timedelta(days=day - 1)


def test_classify_uses_first_matching_rule(spark):
    requests_df = create_requests_df(
        spark, [{"path": row[0]} for row in ACCESS_KIND_CASES]
    )
    assert_rows(
        requests_df.select("path", *map(classify, RULE_SETS.values())),
        ACCESS_KIND_CASES,
    )


def test_underscore_is_the_only_pattern_wildcard(spark):
    requests_df = create_requests_df(
        spark, [{"path": "/100%\\x"}, {"path": "/1000\\x"}]
    )
    classified_df = requests_df.select("path", classify([Pattern("100%\\_", "hit")]))
    assert_rows(classified_df, [("/100%\\x", "hit"), ("/1000\\x", "other")])


def test_body_key_overrides_logged_key_only_for_polygon_prefix(spark):
    # These API keys are dummy test values.
    key_by_body = {
        build_api_key_body("K1"): "K1",
        f"[{build_api_key_body('K1')}]": "[K1]",
        r'"{\"api_key_id\":\"K1\",\"x\":\"y\"}"': r"K1\",\"x\":\"y",
        '"{\\"api_key_id\\":\\"K\n$1\\"}"': "K\n$1",
        '{"api_key_id":"K1"}': '{"api_key_id":"K1"}',
        '""': '""',
        None: None,
    }
    for path, expected_keys in [
        ("/gobroker/api/_polygon/auth", key_by_body.values()),
        ("/x", ["old"] * 7),
    ]:
        requests_df = create_requests_df(
            spark,
            [{"path": path, "key_id": "old", "body": body} for body in key_by_body],
        )
        assert_rows(
            categorise(requests_df, []).select("key_id"),
            [(key,) for key in expected_keys],
        )


def test_key_mapping_join_fans_out_request_counts(spark):
    owner_key_pairs = [("a", "k1"), (None, "k1"), ("b", "k2"), (None, "k3"), ("", "k4")]
    base_request = {"ts": datetime(2024, 1, 1, 12), "path": "/gomarkets"}
    requests_df = create_requests_df(
        spark,
        [
            base_request | {"owner_id": owner, "key_id": key}
            for owner, key in owner_key_pairs
        ],
    )
    counts_df = attribution.request_counts(categorise_history(requests_df))
    mapping_df = attribution.key_mapping(counts_df)

    assert_rows(mapping_df.select("owner_id", "key_id"), owner_key_pairs)
    assert_rows(
        attribution.owner_access_summary(counts_df, mapping_df).select(
            "owner_id", "request_count"
        ),
        [("a", 3), ("b", 1), ("", 1), (None, 2)],
    )
    activity_df = attribution.daily_activity(counts_df, mapping_df)
    assert_rows(
        activity_df.select("owner_id", "request_count"),
        [("a", 1), ("a", 2), ("b", 1), ("", 1)],
    )
    assert_rows(
        active_users.daily_active_by_kind(activity_df),
        [(january_date(1), 0, 0, 0, 0, 0, 0)],
    )


def test_local_day_handles_daylight_saving_time(spark):
    expected_dates = {
        datetime(2024, 1, 2, 4, 59, 59): date(2024, 1, 1),
        datetime(2024, 3, 11, 3, 59, 59): date(2024, 3, 10),
        datetime(2024, 3, 11, 4): date(2024, 3, 11),
        datetime(2024, 11, 4, 4, 59, 59): date(2024, 11, 3),
    }
    requests_df = create_requests_df(spark, [{"ts": ts} for ts in expected_dates])
    assert_rows(requests_df.select("ts", dates.local_day()), expected_dates.items())


def test_instant_round_trip_is_exact_in_session_time_zone_dst_gap(spark):
    timestamps = [
        datetime(2021, 9, 26, 3, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    requests_df = create_requests_df(
        spark, [{"ts": ts} for ts in timestamps]
    ).withColumn("at", dates.to_instant())
    assert_rows(
        requests_df.select(dates.from_instant("at"), dates.epoch_micros()),
        [
            (ts, dates.timedelta_to_micros(ts - datetime(1970, 1, 1)))
            for ts in timestamps
        ],
    )


def test_rolling_active_users_defaults_to_thirty_day_window(spark):
    rows = [
        (january_date(1), "a", "data"),
        (january_date(30), "b", "live_v2"),
        (january_date(5), "c", "internal"),
    ]
    rolling_df = active_users.rolling_active_users(
        create_df(spark, ACTIVITY, rows * 2), january_date(33)
    )
    assert_rows(
        rolling_df, [(january_date(day), 2 if day == 30 else 1) for day in range(1, 33)]
    )


def test_window_length_and_access_kinds_are_configurable(spark):
    rows = [(january_date(day), "a", "internal") for day in (1, 2, 9)]
    activity_df = create_df(spark, ACTIVITY, rows)
    rolling_df = active_users.rolling_active_users(
        activity_df, january_date(31), 2, ["internal"]
    )
    assert_rows(rolling_df, [(january_date(day), 1) for day in (1, 2, 3, 9, 10)])


def test_weekly_report_counts_only_funded_users_in_current_week(spark):
    active_rows = [
        (january_date(7), "a", "data"),
        (january_date(8), "a", "data"),
        (january_date(2), "b", "other"),
    ]
    funded_rows = [
        (january_date(8), "c"),
        (january_date(1), "b"),
        (january_date(1), "c"),
        (january_date(-6), None),
    ]
    report_df = active_users.weekly_active_vs_funded(
        create_df(spark, ACTIVITY, active_rows),
        create_df(spark, {"dt": "date", "owner_id": "string"}, funded_rows),
        today=january_date(10),
    )
    expected = [
        (january_date(-6), 0, 0, 0),
        (january_date(1), 2, 2, 3),
        (january_date(8), 0, 1, 1),
    ]
    assert report_df.collect() == expected


def test_daily_report_is_sorted_by_date(spark):
    rows = [(january_date(day * 7 % 31), "a", "other") for day in range(31)]
    report_df = active_users.daily_active_by_kind(create_df(spark, ACTIVITY, rows))
    assert [row.dt for row in report_df.collect()] == [
        january_date(day) for day in range(31)
    ]


def test_fingerprint_distinguishes_nulls_empty_strings_and_delimiters(spark):
    rows = list(product([None, "", ",", "a", "a,", "a,a"], repeat=2))
    pairs_df = create_df(spark, {"x": "string", "y": "string"}, rows * 2)
    assert pairs_df.select(fingerprint("x", "y")).distinct().count() == len(rows)
