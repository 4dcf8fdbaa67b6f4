"""Stream jobs: window edges, end-of-input flush, restart and replayed micro-batches."""

from __future__ import annotations

import datetime as dt
import json
import logging
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar import schemas as S
from visitstar.streaming import jobs as J

UTC = dt.timezone.utc
MESSAGE_SCHEMA = pa.schema([("message_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                            ("data", pa.binary())])


def _visit(n_views: int) -> bytes:
    # Made up for the test: a minimal visit with n page views.
    events = [{"event": {"event_type": "page_view", "timestamp": "2024-07-01T00:00:00Z",
                         "details": {"page_url": "https://example.com/", "referrer_url": None}}}] * n_views
    return json.dumps({"session_id": "S", "user_id": "U", "device_type": "mobile", "geolocation": None,
                       "user_agent": None, "events": events}).encode()


def _write_messages(folder: str, batches: list[list[tuple]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        table = pa.table({"message_id": [r[0] for r in rows], "publish_time": [r[1] for r in rows],
                          "data": [r[2] for r in rows]}, schema=MESSAGE_SCHEMA)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table, path)
            # The file source takes files in modification-time order; make it the write order.
            stamp = 1_700_000_000 + i
            os.utime(path, (stamp, stamp))


def _stream(spark, folder):
    return spark.readStream.schema(S.VISIT_MESSAGES).option("maxFilesPerTrigger", "1").parquet(folder)


def test_minute_windows_close_and_flush_once(spark, scratch, caplog):
    t0 = dt.datetime(2024, 7, 1, tzinfo=UTC)
    times = [t0, t0 + dt.timedelta(seconds=59, microseconds=999999), t0 + dt.timedelta(seconds=60),
             t0 + dt.timedelta(seconds=150)]
    src = os.path.join(scratch, "messages")
    _write_messages(src, [[(str(i), t, _visit(1))] for i, t in enumerate(times)])
    root = os.path.join(scratch, "out")
    with caplog.at_level(logging.INFO, logger="visitstar.metrics"):
        out = J.publish_metrics(_stream(spark, src), root, lateness="0 seconds").await_done()
    got = sorted((r["timestamp"].replace(tzinfo=UTC), r["count"])
                 for r in out.read(spark, "realtime_events").collect())
    assert got == [(t0 + dt.timedelta(minutes=1), 2), (t0 + dt.timedelta(minutes=2), 1),
                   (t0 + dt.timedelta(minutes=3), 1)]
    logged = [r.getMessage() for r in caplog.records if r.getMessage().startswith("stats:pageviews:")]
    assert len(logged) == 3
    # A restart with no new data publishes nothing again.
    again = J.publish_metrics(_stream(spark, src), root, lateness="0 seconds").await_done()
    assert again.read(spark, "realtime_events").count() == 3


def test_late_message_beyond_lateness_is_dropped(spark, scratch):
    t0 = dt.datetime(2024, 7, 1, tzinfo=UTC)
    # Spark checks lateness against the watermark of the previous batch, so the
    # late message comes two batches after the one that moved time forward.
    batches = [[("a", t0 + dt.timedelta(minutes=10), _visit(1))],
               [("b", t0 + dt.timedelta(minutes=10, seconds=1), _visit(1))],
               [("c", t0, _visit(5))]]
    src = os.path.join(scratch, "messages")
    _write_messages(src, batches)
    out = J.publish_metrics(_stream(spark, src), os.path.join(scratch, "out"), lateness="1 minute",
                            log_rows=False).await_done()
    got = {r["timestamp"].replace(tzinfo=UTC): r["count"] for r in out.read(spark, "realtime_events").collect()}
    assert got == {t0 + dt.timedelta(minutes=11): 2}


def _split_messages(folder: str, parts: int) -> list[list[tuple]]:
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "visit_messages.parquet"))
    rows = list(zip(*[table.column(c).to_pylist() for c in ("message_id", "publish_time", "data")]))
    size = -(-len(rows) // parts)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def _counts(spark, out) -> dict:
    return {r["output"]: r["rows"] for r in out.counts(spark).collect()}


def test_ingest_restart_gives_the_same_tables(spark, scratch):
    batches = _split_messages(scratch, 4)
    whole_src, part_src = os.path.join(scratch, "all"), os.path.join(scratch, "part")
    _write_messages(whole_src, batches)
    whole = _counts(spark, J.run_ingest(_stream(spark, whole_src), os.path.join(scratch, "a")).await_done())

    _write_messages(part_src, batches[:2])
    root = os.path.join(scratch, "b")
    J.run_ingest(_stream(spark, part_src), root).await_done()
    _write_messages(part_src, batches)  # the rest arrives; files already seen are skipped
    resumed = _counts(spark, J.run_ingest(_stream(spark, part_src), root).await_done())
    assert resumed == whole
    assert whole["sessions"] > 0 and whole["dead_letters"] > 0


def test_replayed_micro_batch_leaves_no_duplicates(spark, scratch):
    lines = spark.createDataFrame(
        # Made up for the test: one valid visit and one broken line.
        [("m1", None, _visit(2).decode(), None, None), ("m2", None, "{oops", None, None)],
        "source_file string, line_no bigint, line string, _prior string, _payload string")
    root = os.path.join(scratch, "out")
    J.ingest_batch(lines, 7, root, "ingest")
    J.ingest_batch(lines, 7, root, "ingest")  # the same micro-batch, replayed
    assert J.read_stream_table(spark, f"{root}/sessions", "sessions").count() == 1
    assert J.read_stream_table(spark, f"{root}/pageview_events", "pageview_events").count() == 2
    assert J.read_stream_table(spark, f"{root}/dead_letters", "dead_letters").count() == 1


def test_archive_keeps_every_message_and_byte(spark, scratch):
    batches = _split_messages(scratch, 3)
    src = os.path.join(scratch, "messages")
    _write_messages(src, batches[:1])
    root = os.path.join(scratch, "out")
    J.archive_raw(_stream(spark, src), root).await_done()
    _write_messages(src, batches)
    out = J.archive_raw(_stream(spark, src), root).await_done()
    windows = J.archive_windows(spark, out.archive)
    total = windows.agg(F.sum("messages"), F.sum("bytes")).first()
    rows = [r for b in batches for r in b]
    assert total[0] == len(rows)
    assert total[1] == sum(len(r[2]) for r in rows)
    starts = [r["window_start"] for r in windows.collect()]
    assert all(s.minute % 5 == 0 and s.second == 0 for s in starts)


def test_push_envelopes(spark):
    import base64

    def body(data):
        return json.dumps({"message": {"data": data, "messageId": "1", "publishTime": "2024-07-01T00:00:00Z"}})

    good = base64.b64encode(_visit(1)).decode()
    # Made up for the test: envelopes in every shape the unwrapping must handle.
    rows = [("ok", body(good)), ("split", body(good[:10] + "\n" + good[10:])), ("empty", body("")),
            ("not json", "nope"), ("no message", "{}"), ("null data", body(None)),
            ("bad base64", body("!!!")), ("not utf8", body(base64.b64encode(b"\xff\xfe").decode()))]
    df = spark.createDataFrame([(r, dt.datetime(2024, 7, 1), b) for r, b in rows],
                               "request_id string, received_at timestamp, body string")
    from visitstar.streaming.messages import unwrap_push_envelopes

    got = {r["request_id"]: (r["reason"], r["value"]) for r in unwrap_push_envelopes(df).collect()}
    assert got["ok"] == (None, _visit(1).decode())
    assert got["split"] == (None, _visit(1).decode())
    assert got["empty"] == (None, "")
    assert got["not json"][0] == got["no message"][0] == got["null data"][0] == "bad_envelope"
    assert got["bad base64"][0] == got["not utf8"][0] == "bad_encoding"
