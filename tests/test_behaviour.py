"""Reports on what visitors do, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar import schemas as S
from visitstar.operators import journeys as JO
from visitstar.operators import reports as R
from visitstar.operators import users as U
from visitstar.operators.fields import field_types
from visitstar.operators.sharing import pseudonymised
from visitstar.plans import queries as P
from visitstar.sources.readers import read_table

VIEWS = "session_key string, timestamp timestamp, page_url string, referrer_url string"
ADDS = "session_key string, timestamp timestamp, product_id string, product_name string, category string, quantity bigint, price double"
BUYS = ("session_key string, timestamp timestamp, order_id string, currency string, amount double, "
        "items array<struct<quantity: bigint, price: double, category: string, product_name: string, product_id: string>>")


def at(second: int | None):
    return None if second is None else dt.datetime(2024, 7, 1, 12, 0, second)


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def adds(spark, *given):
    return spark.createDataFrame([(key, at(t), "P", "N", "C", n, price) for key, t, n, price in given], ADDS)


def buys(spark, *given):
    return spark.createDataFrame([(key, at(t), order, "USD", 1.0, None if ids is None else [(1, 1.0, "C", "N", i) for i in ids]) for key, t, order, ids in given], BUYS)


def test_page_flow(spark):
    late = dt.datetime(2024, 7, 3)
    given = [("a", at(1), "/x"), ("a", at(1), "/x"), ("a", at(2), None), ("a", at(2), "/y"), ("a", late, "/x"), ("b", at(1), "/x"), ("b", None, "/z"), ("c", late, "/x"), ("c", at(5), "/x")]
    views = spark.createDataFrame([(*row, "") for row in given], VIEWS)
    assert rows(JO.page_flow(views)) == sorted([
        ("/x", "/y", False, 1, 0.2), ("/y", None, False, 1, 1.0), (None, "/x", False, 1, 1.0), ("/x", "/x", False, 1, 0.2), ("/x", None, True, 3, 0.6)], key=str)


def test_revenue_sources(spark):
    shop, late = "https://shop.example/p", dt.datetime(2024, 7, 3)
    views = spark.createDataFrame([
        ("a", at(1), shop, "http://b.example/"), ("a", at(1), shop, "http://A.example:80/"), ("a", at(3), shop, shop), ("a", at(5), None, "http://c.example"),
        ("b", at(9), shop, "http://b.example/"), ("c", None, shop, "http://b.example/"), ("d", at(1), shop, "")], VIEWS)
    sale = lambda key, time, amount, currency: (key, time, "o", currency, amount, None)
    orders = spark.createDataFrame([
        sale("a", at(1), 1.1, "usd"), sale("a", at(1), 1.1, "usd"), sale("a", at(4), 2.2, "USD"), sale("a", late, 5.0, "EUR"), sale("a", at(0), None, "USD"),
        sale("b", at(8), 3.0, None), sale("b", None, 4.0, "USD"), sale("c", late, 1.0, "USD"), sale("d", late, float("nan"), "USD")], BUYS)
    assert rows(JO.revenue_sources(views, orders)) == sorted([("a.example", 2, 3.3), ("c.example", 1, 0.0), (None, 5, 5.0)], key=str)


def test_automated_traffic(spark):
    """User agents and page views are made up for the test."""
    agents = [("crawler", "Example-Crawler/1.0"), ("person", "Mozilla/5.0 (X11)"), ("person", None), ("daily", "x"), ("quiet", "curl/8.0")]
    sessions = spark.createDataFrame(agents, "session_key string, user_agent string")
    visits = [("person", at(s), f"/{s}") for s in range(9)] + [("person", None, "/")] + [("daily", dt.datetime(2024, 7, d), f"/{d}") for d in (1, 2, 3)]
    visits += [("fast", at(s), "/same") for s in range(5)] * 2 + [("crawler", at(1), None)]
    found = JO.automated_traffic(sessions, spark.createDataFrame([(*v, "") for v in visits], VIEWS), days=3, per_minute=10, repeats=5)
    assert rows(found) == sorted([("crawler", ["declared"], 1, 1, 1), ("daily", ["tireless"], 3, 3, 1), ("fast", ["monotonous"], 5, 1, 5), ("quiet", ["declared"], 0, 0, 0)], key=str)
    left = JO.without_sessions(spark.createDataFrame([(*v, "") for v in visits], VIEWS), found)
    assert {r.session_key for r in left.collect()} == {"person"}


def test_a_hot_session_is_split_in_joins(spark, scratch):
    hot = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    views = spark.range(200_000).select(hot.alias("session_key"), F.col("id").cast("timestamp").alias("timestamp"), F.col("id").cast("string").alias("page_url"), F.lit("").alias("referrer_url"))
    sessions = spark.range(200_000).select(F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("session_key"), *[F.lit("x").alias(c) for c in R._SESSION_COLS])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = R.join_sessions(views, sessions)
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_pseudonyms(spark):
    secret = "made up for the test" * 5
    given = spark.createDataFrame([("k", "u", "sid", "ua", "g", "tv"), ("K", None, "sid", None, None, "tv")], "session_key string, user_id string, session_id string, user_agent string, geolocation string, device_type string")
    copy = pseudonymised(given, secret)
    sign = lambda value: hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()
    assert rows(copy) == sorted([(sign("k"), sign("u"), "tv"), (sign("K"), None, "tv")], key=str)
    assert copy.columns == ["session_pseudonym", "user_pseudonym", "device_type"]
    plan = copy._jdf.queryExecution().toString().lower()
    key = hashlib.sha256(secret.encode()).digest()
    assert not any(x.hex() in plan for x in (key, bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))) and secret not in plan
    with pytest.raises(ValueError):
        pseudonymised(given, "")


def test_field_types(spark):
    lines = ['{"a": 1, "A": 3.0, "b": [[1.5, "x"], [], {"c": null}], "a": true}', '{"t": "2024-02-30T10:00:00", "u": "2024-02-29T10:00:00.5+02:00", "v": ""}', "[1]", "", '{"a": {"a": 1e3}}', "{"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert rows(field_types(df)) == sorted([
        ("a", "boolean", 1), ("A", "integer", 1), ("b", "array", 1), ("b[]", "array", 2), ("b[][]", "number", 1), ("b[][]", "string", 1), ("b[]", "object", 1), ("b[].c", "null", 1),
        ("t", "string", 1), ("u", "time", 1), ("v", "string", 1), ("a", "object", 1), ("a.a", "integer", 1)], key=str)


def test_late_arrivals(spark):
    from visitstar.operators.quality import late_arrivals

    events = [("b/visits-20240703-1000-p000.jsonl", 1, 1), ("b/visits-20240703-1000-p000.jsonl", 1, 0), ("b/visits-20240702-1200-p000.jsonl", 2, 0), ("b/visits-20240702-1300-p000.jsonl", 2, 0), ("b/other.jsonl", 3, 0)]
    split = spark.createDataFrame([(f, n, 0, at(s), None) for f, n, s in events], "source_file string, line_no bigint, event_index int, timestamp timestamp, event_reason string")
    assert rows(late_arrivals(split)) == [(1, 2)]


def lake(spark, *visits):
    """Visits of (user, device, events); an event is (type, day of July 2024, amount, currency)."""
    details = lambda amount, currency: (*[None] * 8, amount, currency, None)
    rows = [("s", user, device, None, None, events and [((kind, day and dt.datetime(2024, 7, day), details(amount, currency)),) for kind, day, amount, currency in events])
            for user, device, events in visits]
    return spark.createDataFrame(rows, S.VISIT)


def test_user_activity(spark):
    first = ("u", "tv", [("page_view", 2, None, None), ("purchase", 5, 1.1, "usd"), ("purchase", None, 2.2, "USD"), ("purchase", 3, 9.0, "EUR"), ("search", 9, None, None)])
    got = U.user_activity(lake(spark, first, first, ("u", None, None), ("u", "pc", [("add_item_to_cart", None, None, None)]), (None, "tv", []))).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("u", 3, 2, 1, 1, 3, 3.3, dt.datetime(2024, 7, 2), dt.datetime(2024, 7, 9)), (None, 1, 1, 0, 0, 0, 0.0, None, None)], key=str)


def test_returning_users(spark):
    seen = lambda user, *days: (user, "tv", [("x", day, None, None) for day in days])
    got = rows(U.returning_users(lake(spark, seen("a", 1, 7, 8), seen("a", 22), seen("b", 7, None), seen("c", 8), seen(None, 1), ("d", "tv", None))))
    week = dt.date(2024, 7, 1)
    assert got == [(week, 0, 2, 1.0), (week, 1, 1, 0.5), (week, 3, 1, 0.5), (dt.date(2024, 7, 8), 0, 1, 1.0)]


def test_share_tables_keeps_joins(spark):
    folder = data_dir("odd")
    views, sessions = read_table(spark, folder, "dw_pageviews"), read_table(spark, folder, "dw_sessions")
    joined = pseudonymised(views, "a").join(pseudonymised(sessions, "a"), "session_pseudonym").count()
    assert joined == views.join(sessions, "session_key").count()
    assert not pseudonymised(sessions, "a").join(pseudonymised(sessions, "b"), "session_pseudonym").count()
