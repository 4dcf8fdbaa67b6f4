"""Batch rebuilds: laws between outputs, reruns, month partitions and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar.operators import reports as R
from visitstar.operators import star as ST
from visitstar.operators import validate as V
from visitstar.plans import batch as B
from visitstar.sources.readers import read_table


def _lines(spark, folder="sf0.001"):
    return read_table(spark, data_dir(folder), "visit_lines")


def _counts(spark, out) -> dict:
    return {r["output"]: r["rows"] for r in out.counts(spark).collect()}


def test_run_batch_laws(spark, scratch):
    lines = _lines(spark, "odd")
    counts = _counts(spark, B.run_batch(spark, lines, scratch))
    verdicts = V.validate_visits(lines).groupBy("reason").count().collect()
    rejects = {r["reason"]: r["count"] for r in verdicts if r["reason"] is not None}
    assert counts["sessions"] + sum(rejects.values()) == lines.count()
    assert counts["lake"] == counts["sessions"] + sum(n for k, n in rejects.items() if k != "malformed_json")
    split = V.split_visits(lines)
    events = ST.routed_events(split).count()
    event_rejects = ST.routed_events(split).where(F.col("route") == "invalid").count()
    assert events == counts["pageview_events"] + counts["addtocart_events"] + counts["purchase_events"] \
        + event_rejects
    assert counts["dead_letters"] == sum(rejects.values()) + event_rejects


def _months(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("event_month").distinct().collect()}


def test_rerun_replaces_rows_and_stale_months(spark, scratch):
    from visitstar.functions.timeparse import utc_month

    lines = _lines(spark)
    first = B.run_batch(spark, lines, scratch)
    before = _months(spark, first.tables["pageview_events"])
    # Second run over the backlog files of the first nine days only.
    later = lines.where(F.col("source_file").contains("/2024/07/0"))
    second = B.run_batch(spark, later, scratch)
    expected = {r[0] for r in ST.pageview_events(V.split_visits(later))
                .select(utc_month(F.col("timestamp"))).distinct().collect()}
    after = _months(spark, second.tables["pageview_events"])
    assert after == expected and after < before
    assert _counts(spark, second)["sessions"] == ST.sessions(V.split_visits(later)).count()


def test_outputs_as_views_in_sql(spark, scratch):
    out = B.run_batch(spark, _lines(spark), scratch)
    out.create_views(spark, "web_")
    got = spark.sql("SELECT page_url, count(*) FROM web_pageview_events GROUP BY page_url").collect()
    want = R.visits_by_page(out.read(spark, "pageview_events")).collect()
    assert got and {tuple(r) for r in got} == {(r["url"], r["visits"]) for r in want}


def test_star_partitions_sum_to_tables(spark, scratch):
    lines = _lines(spark)
    parts = B.star_partitions(spark, lines, scratch)
    per_table = {r[0]: r[1] for r in parts.groupBy("table_name").agg(F.sum("rows")).collect()}
    split = V.split_visits(lines)
    for name in B.EVENT_TABLES:
        assert per_table.get(name, 0) == ST.STAR_BUILDERS[name](split).count()


def test_month_filter_reads_one_partition(spark, scratch):
    out = B.BatchOutputs(root=scratch, run_id="t")
    B.write_event_tables(B.stage_split(spark, _lines(spark), scratch), scratch, out)
    table = spark.read.parquet(out.tables["pageview_events"])
    plan = R.filter_period(table, "2024-07-10", "2024-07-20")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_month" in plan
    assert "PushedFilters" in plan and "timestamp" in plan


def test_run_elt_counts(spark, scratch):
    lines = _lines(spark)
    counts = _counts(spark, B.run_elt(spark, lines, scratch))
    assert counts["lake"] == counts["sessions"]
    assert counts["lake"] == lines.where(V.parse_json_object(F.col("line")).isNotNull()).count()


def test_core_plans_stay_in_the_jvm(spark):
    split = V.split_visits(_lines(spark))
    for df in (ST.pageview_events(split), ST.dead_letters(split), ST.reject_summary(split)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rebuild_from_archive_counts_encoding_rejects(spark, scratch):
    lines = _lines(spark)
    # Made up for the test: one archived message that is valid, one that is not UTF-8.
    archive = spark.createDataFrame(
        [("a", bytearray(b'{"session_id":"s","user_id":"u","device_type":"d","geolocation":null,'
                         b'"user_agent":null,"events":[]}')), ("a", bytearray(b"\xff\xfe"))],
        "source_file string, data binary")
    counts = _counts(spark, B.rebuild_from_archive(spark, lines, archive, scratch))
    alone = _counts(spark, B.run_batch(spark, lines, os.path.join(scratch, "alone")))
    assert counts["sessions"] == alone["sessions"] + 1
    assert counts["dead_letters"] == alone["dead_letters"] + 1
    letters = spark.read.json(B.BatchOutputs(scratch, "x").root + "/dead_letters")
    assert letters.where(F.col("reason") == "bad_encoding").count() == 1


def test_dashboard_traffic_of_an_empty_period_has_zero_totals(spark):
    folder = data_dir("sf0.001")
    got = R.dashboard_traffic(read_table(spark, folder, "dw_pageviews"), read_table(spark, folder, "dw_sessions"),
                              "1999-01-01", "1999-02-01").collect()
    assert sorted((r["chart"], r["is_total"], r["visits"]) for r in got) == [
        ("day", True, 0), ("device", True, 0), ("page", True, 0)]


def test_empty_input_gives_empty_outputs(spark, scratch):
    empty = spark.createDataFrame([], "source_file string, line_no bigint, line string")
    counts = _counts(spark, B.run_batch(spark, empty, scratch))
    assert set(counts) == {"lake", "sessions", "pageview_events", "addtocart_events", "purchase_events",
                           "dead_letters"}
    assert set(counts.values()) == {0}
    out = B.run_batch(spark, empty, os.path.join(scratch, "again"))
    assert all(out.read(spark, name).count() == 0 for name in out.tables)


def test_event_files_are_sorted_by_session_key(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    out = B.run_batch(spark, _lines(spark, "sf0.01"), scratch)
    files = glob.glob(os.path.join(out.tables["pageview_events"], "*", "*.parquet"))
    assert files
    for f in files:
        keys = pq.ParquetFile(f).read(columns=["session_key"]).column("session_key").to_pylist()
        assert keys == sorted(keys)


def test_sql_style_and_pipeline_rebuilds_agree_on_clean_visits(spark, scratch):
    lines = _lines(spark, "sf0.01")
    split = V.split_visits(lines)
    dirty = split.where(F.col("reason").isNotNull() | (F.col("route") == "invalid")).select("source_file", "line_no")
    clean = lines.join(dirty, ["source_file", "line_no"], "left_anti")
    pipeline = _counts(spark, B.run_batch(spark, clean, os.path.join(scratch, "pipeline")))
    sql_style = _counts(spark, B.run_elt(spark, clean, os.path.join(scratch, "elt")))
    for name in ("lake", "sessions", "pageview_events", "addtocart_events", "purchase_events"):
        assert pipeline[name] == sql_style[name], name
    assert pipeline["dead_letters"] == 0
