"""Visit and event rules on single-change variants of one base visit."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from visitstar.operators import star as ST
from visitstar.operators import validate as V

# Made up for these tests: one visit spanning two months, both timestamp
# forms, and an amount with float noise.
BASE = {
    "session_id": "SID-1234", "user_id": "UID-5678", "device_type": "desktop",
    "geolocation": "10.5,-20.25", "user_agent": "agent/1",
    "events": [
        {"event": {"event_type": "page_view", "timestamp": "2024-01-31T23:59:50Z",
                   "details": {"page_url": "https://example.com/home", "referrer_url": None}}},
        {"event": {"event_type": "add_item_to_cart", "timestamp": "2024-02-01T00:00:10.123456",
                   "details": {"product_id": "P-1", "product_name": '12" Tablet', "category": "hardware",
                               "price": 699.99, "quantity": 6}}},
        {"event": {"event_type": "purchase", "timestamp": "2024-02-01T00:00:40Z",
                   "details": {"order_id": "ORD-1", "amount": 4199.9400000000005, "currency": "USD",
                               "items": [{"product_id": "P-1", "product_name": '12" Tablet',
                                          "category": "hardware", "price": 699.99, "quantity": 6}]}}},
    ],
}
SHA256_KEY = "20a9a862a267011fd3a8b528bec35d3d6893a3cc1d4ce10c82745adec2ac85b1"
SHA1_KEY = "7905b6a0b375c462bacf2dd12686c788c8467e8b"


def visit(change=None) -> dict:
    v = copy.deepcopy(BASE)
    if change:
        change(v)
    return v


def text(v) -> str:
    return json.dumps(v)


def _drop(path):
    def f(v):
        target = v
        for p in path[:-1]:
            target = target[p]
        del target[path[-1]]
    return f


def _set(path, value):
    def f(v):
        target = v
        for p in path[:-1]:
            target = target[p]
        target[path[-1]] = value
    return f


DETAILS0 = ["events", 0, "event", "details"]
CART = ["events", 1, "event"]

# (lines, sessions, routed events, rejects, reasons)
CASES = {
    "base": ([text(visit())], 1, 3, 0, set()),
    "truncated": ([text(visit())[:-5]], 0, 0, 1, {"malformed_json"}),
    "empty line": ([""], 0, 0, 1, {"malformed_json"}),
    "blank line": (["  \t"], 0, 0, 1, {"malformed_json"}),
    "array": (["[1]"], 0, 0, 1, {"malformed_json"}),
    "json null": (["null"], 0, 0, 1, {"malformed_json"}),
    "scalar": (['"visit"'], 0, 0, 1, {"malformed_json"}),
    "trailing text": ([text(visit()) + " x"], 0, 0, 1, {"malformed_json"}),
    "end of an array": ([text(visit()) + end for end in (',0]{"b":2}', ' , 0 ]', ',"0"],[1', ",0]")], 0, 0, 4, {"malformed_json"}),
    "user absent": ([text(visit(_drop(["user_id"])))], 0, 0, 1, {"missing_field"}),
    "user null": ([text(visit(_set(["user_id"], None)))], 0, 0, 1, {"bad_type"}),
    "user numeric": ([text(visit(_set(["user_id"], 5678)))], 0, 0, 1, {"bad_type"}),
    "geo absent": ([text(visit(_drop(["geolocation"])))], 0, 0, 1, {"missing_field"}),
    "geo null": ([text(visit(_set(["geolocation"], None)))], 1, 3, 0, set()),
    "events absent": ([text(visit(_drop(["events"])))], 0, 0, 1, {"missing_field"}),
    "events null": ([text(visit(_set(["events"], None)))], 0, 0, 1, {"bad_type"}),
    "events object": ([text(visit(_set(["events"], {"a": 1})))], 0, 0, 1, {"bad_type"}),
    "events empty": ([text(visit(_set(["events"], [])))], 1, 0, 0, set()),
    "referrer absent": ([text(visit(_drop(DETAILS0 + ["referrer_url"])))], 1, 2, 1, {"missing_field"}),
    "referrer empty": ([text(visit(_set(DETAILS0 + ["referrer_url"], "")))], 1, 3, 0, set()),
    "no wrapper": ([text(visit(_set(["events", 0], BASE["events"][0]["event"])))], 1, 2, 1, {"missing_field"}),
    "details null": ([text(visit(_set(DETAILS0, None)))], 1, 2, 1, {"missing_field"}),
    "unknown type": ([text(visit(_set(["events", 0, "event", "event_type"], "search")))], 1, 2, 1,
                     {"unknown_event_type"}),
    "mis-cased type": ([text(visit(_set(["events", 0, "event", "event_type"], "PAGE_VIEW")))], 1, 2, 1,
                       {"unknown_event_type"}),
    "timestamp null": ([text(visit(_set(["events", 0, "event", "timestamp"], None)))], 1, 3, 0, set()),
    "timestamp nope": ([text(visit(_set(["events", 0, "event", "timestamp"], "nope")))], 1, 2, 1, {"bad_type"}),
    "timestamp empty": ([text(visit(_set(["events", 0, "event", "timestamp"], "")))], 1, 2, 1, {"bad_type"}),
    "timestamp day first": ([text(visit(_set(["events", 0, "event", "timestamp"], "31/07/2024 10:00")))],
                            1, 2, 1, {"bad_type"}),
    "quantity 2.5": ([text(visit(_set(CART + ["details", "quantity"], 2.5)))], 1, 2, 1, {"bad_type"}),
    "quantity text": ([text(visit(_set(CART + ["details", "quantity"], "3")))], 1, 2, 1, {"bad_type"}),
    "quantity negative": ([text(visit(_set(CART + ["details", "quantity"], -1)))], 1, 3, 0, set()),
    "price text": ([text(visit(_set(CART + ["details", "price"], "9.99")))], 1, 2, 1, {"bad_type"}),
    "extra keys": ([text(visit(_set(["extra"], {"x": [1]})))], 1, 3, 0, set()),
    "device tv": ([text(visit(_set(["device_type"], "tv")))], 1, 3, 0, set()),
    "items empty": ([text(visit(_set(["events", 2, "event", "details", "items"], [])))], 1, 3, 0, set()),
    "items object": ([text(visit(_set(["events", 2, "event", "details", "items"], {})))], 1, 2, 1,
                     {"bad_type"}),
    "twice": ([text(visit()), text(visit())], 2, 6, 0, set()),
    "another user": ([text(visit()), text(visit(_set(["user_id"], "UID-0001")))], 2, 6, 0, set()),
    "trailing carriage return": ([text(visit()) + "\r"], 1, 3, 0, set()),
}


def _split(spark, lines, name="f.jsonl"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    return V.split_visits(df)


@pytest.fixture(scope="module")
def case_results(spark):
    """Every case split in one job: per case, sessions, routed events and reject reasons."""
    rows = [(case, i + 1, line) for case, (lines, *_rest) in CASES.items() for i, line in enumerate(lines)]
    split = V.split_visits(spark.createDataFrame(rows, "source_file string, line_no bigint, line string"))
    split = split.cache()
    sessions = {r[0]: r[1] for r in ST.session_rows(split).groupBy("source_file").count().collect()}
    routed = {r[0]: r[1] for r in ST.routed_events(split).where(F.col("route") != "invalid")
              .groupBy("source_file").count().collect()}
    letters: dict[str, list[str]] = {}
    lv = ST._reject_level()
    for r in split.where(lv.isNotNull()).select(
            "source_file", F.coalesce(F.col("reason"), F.col("event_reason"))).collect():
        letters.setdefault(r[0], []).append(r[1])
    total_letters = ST.dead_letters(split).count()
    split.unpersist()
    assert total_letters == sum(len(v) for v in letters.values())
    return sessions, routed, letters


@pytest.mark.parametrize("case", sorted(CASES))
def test_split_counts_and_reasons(case_results, case):
    _lines, n_sessions, n_routed, n_rejects, reasons = CASES[case]
    sessions, routed, letters = case_results
    got = (sessions.get(case, 0), routed.get(case, 0), len(letters.get(case, [])))
    assert got == (n_sessions, n_routed, n_rejects)
    assert set(letters.get(case, [])) == reasons


def test_repeated_keys_last_one_counts(spark):
    line = text(visit()).replace('"user_id": "UID-5678"', '"user_id": "UID-shadowed", "user_id": "UID-5678"')
    keys = ST.sessions(_split(spark, [line])).select("session_key").collect()
    assert [r[0] for r in keys] == [SHA256_KEY]


def test_session_keys_both_profiles(spark):
    from visitstar.functions.keys import session_key_sha1

    split = _split(spark, [text(visit())])
    assert ST.sessions(split).first()["session_key"] == SHA256_KEY
    sha1 = spark.createDataFrame([("SID-1234", "UID-5678", "desktop")], "a string, b string, c string").select(
        session_key_sha1(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert sha1 == SHA1_KEY


def test_typed_values_of_base_visit(spark):
    split = _split(spark, [text(visit())])
    pv = ST.pageview_events(split).first()
    cart = ST.addtocart_events(split).first()
    buy = ST.purchase_events(split).first()
    utc = dt.timezone.utc
    assert pv["timestamp"].replace(tzinfo=utc) == dt.datetime(2024, 1, 31, 23, 59, 50, tzinfo=utc)
    assert pv["referrer_url"] is None
    assert cart["timestamp"].replace(tzinfo=utc) == dt.datetime(2024, 2, 1, 0, 0, 10, 123456, tzinfo=utc)
    assert (cart["quantity"], cart["price"], cart["product_name"]) == (6, 699.99, '12" Tablet')
    assert buy["amount"] == 4199.9400000000005
    assert [tuple(i) for i in buy["items"]] == [(6, 699.99, "hardware", '12" Tablet', "P-1")]


def test_zoned_timestamps_are_honoured(spark):
    v = visit(_set(["events", 0, "event", "timestamp"], "2024-01-31T23:59:50.5+02:00"))
    pv = ST.pageview_events(_split(spark, [text(v)])).first()
    expected = dt.datetime(2024, 1, 31, 21, 59, 50, 500000, tzinfo=dt.timezone.utc)
    assert pv["timestamp"].replace(tzinfo=dt.timezone.utc) == expected


def test_item_fields_that_do_not_fit_become_null(spark):
    bad_item = {"product_id": 7, "product_name": "X", "category": None, "price": "1.00", "quantity": 2.5}
    v = visit(_set(["events", 2, "event", "details", "items"], [bad_item, 3]))
    items = ST.purchase_events(_split(spark, [text(v)])).first()["items"]
    assert [tuple(i) for i in items] == [(None, None, None, "X", None), (None, None, None, None, None)]


def test_payload_of_event_reject_is_the_element(spark):
    v = visit(_set(["events", 0, "event", "event_type"], "search"))
    letter = ST.dead_letters(_split(spark, [text(v)])).first()
    assert letter["level"] == "event"
    assert json.loads(letter["payload"]) == v["events"][0]
