"""The backlog read from JSON-lines files, and the command line over it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar.operators import star as ST
from visitstar.operators import validate as V
from visitstar.plans import batch as B
from visitstar.sources.readers import read_table, read_visit_files


def _write_backlog(spark, folder: str) -> int:
    """Write the sf0.001 backlog table back out as its JSON-lines files."""
    rows = read_table(spark, data_dir("sf0.001"), "visit_lines").orderBy("source_file", "line_no").collect()
    files: dict[str, list[str]] = {}
    for r in rows:
        files.setdefault(r["source_file"], []).append(r["line"])
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return len(rows)


def test_files_read_as_the_table(spark, scratch):
    n = _write_backlog(spark, scratch)
    lines = read_visit_files(spark, os.path.join(scratch, "backlog/*/*/*/*.jsonl"))
    assert lines.count() == n
    table = read_table(spark, data_dir("sf0.001"), "visit_lines")
    got = {(os.path.relpath(r["source_file"].replace("file:", ""), scratch), r["line_no"], r["line"])
           for r in lines.collect()}
    want = {(r["source_file"], r["line_no"], r["line"]) for r in table.collect()}
    assert got == want  # line numbers, trailing carriage returns and blank lines kept
    plain = read_visit_files(spark, os.path.join(scratch, "backlog/*/*/*/*.jsonl"), numbered=False)
    assert sorted(r["line"] for r in plain.collect()) == sorted(r["line"] for r in table.collect())
    assert "Exchange" not in plain._jdf.queryExecution().executedPlan().toString()


def test_line_numbers_hold_across_splits_of_a_file(spark, scratch):
    n = _write_backlog(spark, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # many splits per file
    try:
        lines = read_visit_files(spark, os.path.join(scratch, "backlog/*/*/*/*.jsonl"))
        got = {(os.path.relpath(r["source_file"].replace("file:", ""), scratch), r["line_no"], r["line"])
               for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    table = read_table(spark, data_dir("sf0.001"), "visit_lines")
    assert len(got) == n
    assert got == {(r["source_file"], r["line_no"], r["line"]) for r in table.collect()}


def test_batch_over_files_equals_batch_over_table(spark, scratch):
    _write_backlog(spark, os.path.join(scratch, "in"))
    files = read_visit_files(spark, os.path.join(scratch, "in", "backlog/*/*/*/*.jsonl"))
    table = read_table(spark, data_dir("sf0.001"), "visit_lines")
    a = {r["output"]: r["rows"] for r in B.run_batch(spark, files, os.path.join(scratch, "a")).counts(spark).collect()}
    b = {r["output"]: r["rows"] for r in B.run_batch(spark, table, os.path.join(scratch, "b")).counts(spark).collect()}
    assert a == b


def test_rounded_purchase_amounts(spark):
    # Made up for the test: one purchase with a noisy amount.
    line = ('{"session_id":"s","user_id":"u","device_type":"d","geolocation":null,"user_agent":null,'
            '"events":[{"event":{"event_type":"purchase","timestamp":null,"details":{"order_id":"o",'
            '"amount":4199.9400000000005,"currency":"USD","items":[]}}}]}')
    split = V.split_visits(spark.createDataFrame([("f", 1, line)], "source_file string, line_no bigint, line string"))
    assert ST.purchase_events(split).first()["amount"] == 4199.9400000000005
    assert ST.purchase_events(split, round_amount=True).first()["amount"] == 4199.94
    assert ST.purchase_events(split).where(F.col("amount") > 0).count() == 1
