"""Approximate reports within their bounds; live counts equal the batch report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar import schemas as S
from visitstar.operators import reports as R
from visitstar.sources.readers import read_table, stream_table
from visitstar.streaming import jobs as J


def test_live_clicks_equal_batch_report_of_ingested_views(spark, scratch):
    folder = data_dir("sf0.01")
    ingest = J.run_ingest(stream_table(spark, folder, "visit_messages", S.VISIT_MESSAGES),
                          os.path.join(scratch, "ingest")).await_done()
    live = J.live_clicks_by_page(stream_table(spark, folder, "visit_messages", S.VISIT_MESSAGES),
                                 os.path.join(scratch, "live")).await_done()
    got = {r["url"]: r["visits"] for r in J.latest_clicks(spark, live.tables["live_clicks"]).collect()}
    want = {r["url"]: r["visits"] for r in R.visits_by_page(ingest.read(spark, "pageview_events")).collect()}
    assert got == want


def test_run_stream_outputs_agree(spark, scratch):
    folder = data_dir("sf0.01")
    messages = stream_table(spark, folder, "visit_messages", S.VISIT_MESSAGES)
    out = J.run_stream(messages, scratch, lateness="3 hours").await_done()
    counts = {r["output"]: r["rows"] for r in out.counts(spark).collect()}
    assert counts["archive"] == read_table(spark, folder, "visit_messages").count()
    minute = J.publish_metrics(stream_table(spark, folder, "visit_messages", S.VISIT_MESSAGES),
                               os.path.join(scratch, "alone"), "3 hours", log_rows=False).await_done()
    assert counts["realtime_events"] == minute.read(spark, "realtime_events").count()
    views = out.read(spark, "realtime_events").agg(F.sum("count")).first()[0]
    assert views >= counts["pageview_events"]  # unvalidated counts include rejected visits' views
