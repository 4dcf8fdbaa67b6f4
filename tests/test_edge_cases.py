"""Rare inputs with written-out results. All visits here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from visitstar import schemas as S
from visitstar.functions.jsonvalue import parse_json_object
from visitstar.functions.timeparse import iso_timestamp, utc_date, utc_stamp, window_start
from visitstar.operators import lake, quality, reports
from visitstar.streaming import jobs as J

UTC = dt.timezone.utc


def test_only_a_single_object_is_a_document(spark):
    good = ['{"a":1}', ' {"a":[1,2]}\r', '{}', '{"a":{"b":"}{"}}']
    bad = ['{"a":1}{"b":2}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1}]', "[{}]", "null", "1", "", " ", '{"a":', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_json_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


def test_times_do_not_depend_on_the_session_zone(spark):
    """The tests' session is in New York, where clocks went back on 2024-11-03 at 06:00 UTC."""
    seconds = lambda text: spark.range(1).select(F.unix_micros(iso_timestamp(F.lit(text)))).first()[0]
    day = int(dt.datetime(2024, 7, 31, tzinfo=UTC).timestamp() * 1e6)
    assert seconds("2024-07-31") == day and seconds("2024-07-31T10:00") == day + 36_000_000_000
    assert seconds("2024-07-31T10:00-04:00") == day + 14 * 3_600_000_000
    start = int(dt.datetime(2024, 11, 3, 5, tzinfo=UTC).timestamp())
    stamps = spark.range(0, 7200, 300).select(utc_stamp(window_start(F.timestamp_seconds(F.col("id") + start + 17), 300)).alias("s")).collect()
    assert [r.s for r in stamps] == [f"20241103T{5 + m // 60:02d}{m % 60:02d}00Z" for m in range(0, 120, 5)]
    last = F.timestamp_micros(F.lit(253402300799999999))
    assert spark.range(1).select(utc_date(last).cast("string")).first()[0] == "9999-12-31"


def test_large_prices_count_in_full(spark):
    item = lambda price, n: {"product_id": "p", "product_name": "n", "category": "c", "price": price, "quantity": n}
    rows = [("k", dt.datetime(2024, 7, 1, tzinfo=UTC), "o1", "USD", 2e14, [item(2e14, 1), item(0.1, 3)]), ("k", None, "o2", "USD", 1e300, [item(1e300, 1)])]
    purchases = spark.createDataFrame(rows, S.STAR_TABLES["purchase_events"])
    assert [(r.category, r.revenue) for r in reports.sales_by_category(purchases.where("order_id = 'o1'")).collect()] == [("c", 200000000000000.3)]
    audited = {r.order_id: (r.items_cents, r.mismatch) for r in quality.amount_audit(purchases).collect()}
    assert audited == {"o1": (20_000_000_000_000_030, True), "o2": (None, True)}


def test_conversion_rates_stay_below_one(spark):
    at = dt.datetime(2024, 7, 1, 12, tzinfo=UTC)
    table = lambda keys: spark.createDataFrame([(k, at) for k in keys], "session_key string, timestamp timestamp")
    row = reports.conversion_funnel(table("aab"), table("bc"), table("cde")).first()
    assert row[1:] == (2, 2, 3, 0.5, 0.5)


def test_inferred_load_of_odd_shapes(spark):
    visit = {"session_id": "s", "geolocation": None, "extra": {}, "tags": [], "events": [{"event": {"event_type": "page_view", "timestamp": "2024-07-31T10:00:00", "details": {}}}]}
    lines = [json.dumps(visit), json.dumps({**visit, "Session_ID": "other"}), "{} {}", "nope"]
    df = lake.load_lake_inferred(spark.createDataFrame([(x,) for x in lines], "line string"))
    kinds = dict(df.dtypes)
    assert kinds["geolocation"] == "string" and kinds["extra"] == "variant" and "timestamp:timestamp" in kinds["events"]
    names = [c for c in df.columns if c.lower().startswith("session_id")]
    rows = df.select(*names, F.unix_seconds(df.events[0]["event"]["timestamp"]).alias("t")).collect()
    assert len(rows) == 2 and {r.t for r in rows} == {int(dt.datetime(2024, 7, 31, 10, tzinfo=UTC).timestamp())}
    assert sorted((str(r[0]), str(r[1])) for r in rows) in ([("None", "s"), ("other", "s")], [("s", "None"), ("s", "other")])


def test_cart_preview(spark):
    event = lambda kind, product: {"event": {"event_type": kind, "timestamp": None, "details": {"product_name": product}}}
    visits = [json.dumps({"session_id": f"s{i}", "events": [event("page_view", None), event("add_item_to_cart", f"p{i}")]}) for i in range(3)]
    rows = lake.cart_preview(lake.load_lake_typed(spark.createDataFrame([(v,) for v in visits], "line string")), n=10).collect()
    assert sorted(map(tuple, rows)) == [("s0", "p0", None), ("s1", "p1", None), ("s2", "p2", None)]


def test_restarted_counts_equal_one_run(spark, scratch):
    """Five messages in minutes 0, 2, 2, 10 and 11; the job stops after two of them and goes on later."""
    body = json.dumps({"events": [{"event": {"event_type": "page_view", "timestamp": None, "details": {}}}]}).encode()

    def write(folder, numbers):
        for i in numbers:
            row = [(str(i), dt.datetime(2024, 7, 1, 0, (0, 2, 2, 10, 11)[i], 5, tzinfo=UTC), bytearray(body))]
            spark.createDataFrame(row, S.VISIT_MESSAGES).coalesce(1).write.mode("append").parquet(folder)

    def run(folder, root):
        stream = spark.readStream.schema(S.VISIT_MESSAGES).option("maxFilesPerTrigger", "1").parquet(folder)
        out = J.publish_metrics(stream, root).await_done()
        return sorted((r.m, r["count"]) for r in out.read(spark, "realtime_events").select(F.minute("timestamp").alias("m"), "count").collect())

    write(f"{scratch}/a", range(5))
    write(f"{scratch}/b", range(2))
    assert run(f"{scratch}/b", f"{scratch}/stopped") == [(1, 1), (3, 1)]
    write(f"{scratch}/b", range(2, 5))
    want = [(1, 1), (3, 2), (11, 1), (12, 1)]
    assert run(f"{scratch}/b", f"{scratch}/stopped") == want
    assert run(f"{scratch}/a", f"{scratch}/whole") == want
