"""Corrections of stored tables. Visits and their damage are made up for the test; stops are made up by failing writes."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.test_growing_tables import STAR, failing, stored
from visitstar.operators import lake as L
from visitstar.operators import star as ST
from visitstar.operators import validate as V
from visitstar.operators.recovery import split_with_recovery
from visitstar.plans import batch as B
from visitstar.plans import corrections as CO
from visitstar.plans import incremental as I

ITEM = {"product_id": "P", "product_name": "N", "category": "C", "price": 1.5, "quantity": 2}


def event(kind: str = "add_item_to_cart", day: str = "2024-07-02", **details) -> dict:
    return {"event_type": kind, "timestamp": f"{day}T10:00:00Z", "details": {**(ITEM if kind == "add_item_to_cart" else {}), **details}}


def visit(user, *events, session: str = "s") -> str:
    return json.dumps({"session_id": session, "user_id": user, "device_type": "tv", "geolocation": None, "user_agent": None, "events": list(events)})


def backlog(spark, *lines: str):
    return spark.createDataFrame([(f"f{n % 2}", n, line) for n, line in enumerate(lines)], "source_file string, line_no bigint, line string")


def files(root: str) -> dict[str, float]:
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/**/*.parquet", recursive=True)}


CASES = [
    ({"event": event()}, None),  # valid from the start
    (event(), "add_item_to_cart"),
    (event(price="3", quantity="-4"), "add_item_to_cart"),
    ({"event": event(price="1e2")}, "add_item_to_cart"),
    ({"event": event(price=" 3")}, None),
    ({"event": event(price="3\n")}, None),
    ({"event": event(price="")}, None),
    ({"event": event(price="03")}, None),
    ({"event": event(quantity="2.5")}, None),
    ({"event": event(quantity=2.5)}, None),
    ({"event": event(product_id=3)}, None),
    ({"event": event("page_view", page_url="/", referrer_url=None, price="3")}, None),
    ({"event": event("purchase", order_id="o", amount="9.99", currency="USD", items=[])}, "purchase"),
    ({**event(), "event": None}, None),  # the key is there, so nothing is put around it
    ({k: v for k, v in event().items() if k != "timestamp"}, None),
    (event("search"), None),
    ([event()], None),
    ("text", None),
]


def test_only_clear_damage_is_undone(spark):
    split = split_with_recovery(backlog(spark, visit("u", *[element for element, _ in CASES]), "{broken", visit("u")))
    rows = split.orderBy("line_no", "event_index").collect()
    assert [r.route if r.recovered else None for r in rows] == [route for _, route in CASES] + [None, None]
    assert (rows[2].price, rows[2].quantity, rows[3].price, rows[12].amount) == (3.0, -4, 100.0, 9.99)
    plain = V.split_visits(backlog(spark, visit("u", *[element for element, _ in CASES]), "{broken", visit("u")))
    others = split.where("NOT recovered").drop("recovered")
    assert Counter(map(str, others.collect())) <= Counter(map(str, plain.select(*others.columns).collect()))


def test_recovered_events_are_added_once(spark, scratch, monkeypatch):
    lines = backlog(spark, *[visit("u", element, {"event": event("search")}) for element, _ in CASES], "{broken")
    first = lines.where("source_file = 'f0'")
    I.run_incremental(spark, first, scratch)
    I.recover_events(spark, lines, scratch)  # f1 isn't loaded yet and is left alone
    loaded = I.run_incremental(spark, lines, scratch)
    before = V.split_visits(lines).transform(ST.reject_summary).where("level = 'event'").agg(F.sum("rejects")).first()[0]
    for at in (1, 3, 4):  # within the star tables, and at the dead letters
        with monkeypatch.context() as patched:
            failing(patched, I, "overwrite_table", at)
            with pytest.raises(InterruptedError):
                I.recover_events(spark, lines, scratch)
    recovered = I.recover_events(spark, lines, scratch).count()
    assert recovered == sum(route is not None for _, route in CASES)
    once = stored(loaded.read, (*STAR, "dead_letters"))
    letters = loaded.read("dead_letters")
    assert recovered + letters.where("level = 'event'").count() == before and letters.where("level = 'visit'").count() == 1
    assert loaded.read("addtocart_events").count() == 1 + 3 and loaded.read("purchase_events").count() == 1
    I.recover_events(spark, lines, scratch)
    assert stored(loaded.read, (*STAR, "dead_letters")) == once
    with pytest.raises(ValueError):
        I.recover_events(spark, first, scratch)


def test_only_the_chosen_month_is_reloaded(spark, scratch, monkeypatch):
    wrong = backlog(spark, visit("a", {"event": event()}, {"event": event(day="2024-08-01", price=7)}), visit("b", {"event": event(price=9)}))
    B.run_batch(spark, wrong, scratch)
    right = backlog(spark, visit("a", {"event": event(price=2)}, {"event": event(day="2024-08-01", price=8)}), *[visit("c", {"event": event()})] * 2)
    cart = lambda: sorted((r.timestamp.month, r.price) for r in spark.read.parquet(f"{scratch}/addtocart_events").collect())
    august = files(f"{scratch}/addtocart_events/event_month=2024-08")
    for at in (1, 3):
        with monkeypatch.context() as patched:
            failing(patched, CO, "overwrite_table", at)
            with pytest.raises(InterruptedError):
                CO.reload_month(spark, right, scratch, "2024-07")
    for _ in range(2):
        CO.reload_month(spark, right, scratch, "2024-07")
        assert cart() == [(7, 1.5), (7, 1.5), (7, 2.0), (8, 7.0)]
        assert sorted(r.user_id for r in spark.read.parquet(f"{scratch}/sessions").collect()) == ["a", "b", "c"]
    assert august and files(f"{scratch}/addtocart_events/event_month=2024-08") == august
    CO.reload_month(spark, right.where("false"), scratch, "2024-07")
    assert cart() == [(8, 7.0)]
    with pytest.raises(ValueError):
        CO.reload_month(spark, right, scratch, "2024-7")


def test_no_filter_parses_lines_again(spark):
    lines, users = backlog(spark, visit("a"), "{broken", '["a"]'), spark.createDataFrame([("a",)], "user_id string")
    for rows in (L.load_lake_typed(lines), CO.lines_of_others(lines, users)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
        assert "parsejson" in plan and not [line for line in plan.splitlines() if "filter" in line and "parsejson" in line]


def test_nothing_of_erased_users_is_left(spark, scratch, monkeypatch):
    cart = {"event": event()}
    keep = [visit("ab", cart), visit(None, cart), '{"user_id": "ab", "a', '{"a', "", 'x "', visit("c", event(product_id="gone-1")), '{"user_id": 5}']
    gone = [visit("gone-1", cart), visit("gone-1", "bad"), '{"user_id": "gone-2"}', '{"user_id": "gone-1", "events', '["gone-2"]']
    lines = backlog(spark, *[line for pair in zip(gone, keep) for line in pair], *keep[len(gone):])
    CO.store_backlog(spark, lines, scratch)
    B.run_batch(spark, CO.read_backlog(spark, scratch), scratch)
    users = spark.createDataFrame([("gone-1",), ("gone-2",), ("gone-2",), (None,), ("unknown",)], "user_id string")
    for module, name, at in ((CO, "overwrite_table", 1), (CO, "overwrite_table", 2), (CO, "overwrite_table", 3), (B, "overwrite_table", 3)):
        with monkeypatch.context() as patched:
            failing(patched, module, name, at)
            with pytest.raises(InterruptedError):
                CO.erase_users(spark, users, scratch)
    want = lines.where(F.col("line").isin(keep))
    fresh = B.run_batch(spark, want, f"{scratch}-fresh")
    for _ in range(2):
        out = CO.erase_users(spark, users, scratch)
        assert Counter(CO.read_backlog(spark, scratch).collect()) == Counter(want.collect())
        read = lambda made: stored(lambda name: made.read(spark, name), made.tables)
        assert read(out) == read(fresh)
    every = spark.read.option("recursiveFileLookup", "true")
    assert not every.schema("user_id string, line string").parquet(f"{scratch}/backlog").where("line LIKE '%user_id\": \"gone%'").count()
    assert not every.schema("user_id string").parquet(f"{scratch}/lake", f"{scratch}/sessions", f"{scratch}/_staged").where("user_id LIKE 'gone%'").count()
    assert len(glob.glob(f"{scratch}/dead_letters/run=*")) == 1
