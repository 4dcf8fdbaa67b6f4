"""Tables that grow: incremental loads, merged files, names in the catalog, and other granularities. Stops are made up by failing writes."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar import schemas as S
from visitstar.operators import reports as R
from visitstar.plans import batch as B
from visitstar.plans import incremental as I
from visitstar.sinks import catalog as C
from visitstar.sources.readers import read_table, read_visit_files
from visitstar.streaming import jobs as J
from visitstar.streaming import tables as T

STAR = tuple(S.STAR_TABLES)


def visit(n: int) -> str:
    """A made-up visit with a page view, a cart addition and an event of an unknown type."""
    day = f"2024-0{7 + n % 2}-1{n % 9}T10:00:00Z"
    item = {"product_id": "P", "product_name": "N", "category": "C", "price": 1.5, "quantity": n}
    events = [("page_view", {"page_url": f"/{n}", "referrer_url": None}), ("add_item_to_cart", item), ("search", {})]
    return json.dumps({"session_id": f"s{n}", "user_id": "u", "device_type": "tv", "geolocation": None, "user_agent": None,
                       "events": [{"event": {"event_type": kind, "timestamp": day, "details": details}} for kind, details in events]})


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f"f{n % 4}", n, visit(n // 2) if n % 5 else "{broken") for n in range(20)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string").cache()


def stored(read, names) -> dict:
    return {name: Counter(map(str, read(name).drop("load", "load_id", "event_month").collect())) for name in names}


def failing(monkeypatch, module, name: str, at: int) -> None:
    """Make a function of a module fail at its ``at``-th call."""
    real, calls = getattr(module, name), []

    def run(*args, **kwargs):
        calls.append(1)
        if len(calls) == at:
            raise InterruptedError(name)
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, run)


def test_loads_give_the_same_tables_however_files_arrive_and_runs_stop(spark, lines, scratch, monkeypatch):
    names = (*STAR, "dead_letters", "ledger")
    whole = stored(I.run_incremental(spark, lines, f"{scratch}/one").read, names)
    batch = {r.output: r.rows for r in B.run_batch(spark, lines, f"{scratch}/batch").counts(spark).collect()}
    assert {name: sum(whole[name].values()) for name in (*STAR, "dead_letters")} == {k: n for k, n in batch.items() if k != "lake"}
    for at in (2, 6, 7):  # within the event tables, at the ledger, at the commit
        with monkeypatch.context() as patched:
            failing(patched, I, "overwrite_table", at)
            with pytest.raises(InterruptedError):
                I.run_incremental(spark, lines.where("source_file < 'f2'"), f"{scratch}/stops")
        assert I.LoadedTables(spark, f"{scratch}/stops").read("ledger").count() == 0
    I.run_incremental(spark, lines.where("source_file = 'f3'"), f"{scratch}/stops")
    loaded = I.run_incremental(spark, lines, f"{scratch}/stops")
    assert stored(loaded.read, names) == whole
    files = sorted(glob.glob(f"{scratch}/stops/**/*.parquet", recursive=True))
    assert stored(I.run_incremental(spark, lines, f"{scratch}/stops").read, names) == whole
    assert sorted(glob.glob(f"{scratch}/stops/**/*.parquet", recursive=True)) == files


def test_ledger_rows_written_out(spark, lines, scratch):
    rows = I.run_incremental(spark, lines, scratch).read("ledger").orderBy("source_file").select("source_file", *I.COUNTS).collect()
    assert list(map(tuple, rows)) == [(f"f{k}", 5, 4, 4, 4, 0, 5) for k in range(4)]


def test_only_new_files_are_opened(spark, scratch):
    os.makedirs(f"{scratch}/in")
    load = lambda: I.new_visit_files(spark, f"{scratch}/in/*.jsonl", f"{scratch}/out")
    for name in "ab":
        with open(f"{scratch}/in/{name}.jsonl", "w") as f:
            f.write(visit(1) + "\n")
        new = load()
        assert [os.path.basename(path) for path in new] == [f"{name}.jsonl"]
        out = I.run_incremental(spark, read_visit_files(spark, new, numbered=False), f"{scratch}/out")
    assert load() == [] and out.read("sessions").count() == 2


def messages(spark, folder: str, numbers: range) -> None:
    rows = [(str(n), bytearray(visit(n).encode())) for n in numbers]
    df = spark.createDataFrame(rows, "message_id string, data binary").withColumn("publish_time", F.lit("2024-08-01T00:00:00Z").cast("timestamp"))
    df.select("message_id", "publish_time", "data").coalesce(1).write.mode("append").parquet(folder)


def ingest(spark, root: str, batches: int, start: int = 0) -> None:
    for k in range(batches):
        messages(spark, f"{root}/in", range(start + 3 * k, start + 3 * k + 3))
        J.run_ingest(spark.readStream.schema(S.VISIT_MESSAGES).parquet(f"{root}/in"), root).await_done()


def test_all_cores_parse_a_micro_batch_that_is_one_file(spark, scratch, monkeypatch):
    tasks, split = [], J.split_visits

    def counted(lines, **options):
        tasks.append(lines.select(F.spark_partition_id()).distinct().count())
        return split(lines, **options)

    monkeypatch.setattr(J, "split_visits", counted)
    ingest(spark, scratch, 1)
    messages(spark, f"{scratch}/in", range(3, 300))
    J.run_ingest(spark.readStream.schema(S.VISIT_MESSAGES).parquet(f"{scratch}/in"), scratch).await_done()
    assert tasks[1] == spark.sparkContext.defaultParallelism
    assert len(glob.glob(f"{scratch}/sessions/load_id=*/*.parquet")) == 2
    assert sum(stored(lambda name: T.read_stream_table(spark, f"{scratch}/{name}", name), ["sessions"])["sessions"].values()) == 300


def test_merging_keeps_rows_also_when_it_stops_and_the_ingest_goes_on(spark, scratch, monkeypatch):
    read = lambda name: T.read_stream_table(spark, f"{scratch}/{name}", name)
    ingest(spark, scratch, 4)
    before = stored(read, T.INGESTED)
    for name, at in (("_rewrite", 1), ("_rewrite", 2), ("_log_step", 2)):  # at the copy, at its way into place, after that
        with monkeypatch.context() as patched:
            failing(patched, T, name, at)
            with pytest.raises(InterruptedError):
                T.merge_tables(spark, scratch)
        assert stored(read, T.INGESTED) == before
    merged = {m.table_name: m for m in T.merge_tables(spark, scratch)}
    assert stored(read, T.INGESTED) == before
    assert len(glob.glob(f"{scratch}/sessions/load_id=*/*.parquet")) == merged["sessions"].files_after == 2
    assert merged["pageview_events"].files_after <= 4 and os.path.isdir(f"{scratch}/pageview_events/event_month=2024-07")
    ingest(spark, scratch, 1, start=12)
    assert sum(stored(read, ["sessions"])["sessions"].values()) == 15
    T.merge_tables(spark, scratch)
    assert len(glob.glob(f"{scratch}/sessions/load_id=*/*.parquet")) == 2
    assert len(stored(read, ["pageview_events"])["pageview_events"]) == 15


def test_names_show_the_new_rows_after_a_rebuild(spark, lines, scratch):
    schema = f"web_{os.path.basename(scratch).replace('-', '_')}"
    count = lambda table: spark.sql(f"SELECT count(*) FROM {schema}.{table}").first()[0]
    first = B.run_batch(spark, lines, scratch, schema=schema)
    assert count("pageview_events") == first.read(spark, "pageview_events").count() == 16
    assert spark.sql(f"SELECT events[0].event.details.page_url FROM {schema}.lake WHERE session_id = 's3'").first()[0] == "/3"
    B.run_batch(spark, lines.where("source_file = 'f1'"), scratch, schema=schema, granularity="DAY", recreate=True)
    assert count("pageview_events") == 4 and count("purchase_events") == 0
    assert "event_day" in spark.table(f"{schema}.pageview_events").columns
    assert len(glob.glob(f"{scratch}/_staged/*/*.parquet")) < 20 and not glob.glob(f"{scratch}/_staged/run=*")


@pytest.mark.parametrize("granularity, first", [("HOUR", "event_hour=2024-07"), ("YEAR", "event_year=2024")])
def test_recreated_tables_have_only_the_new_layout(spark, scratch, granularity, first):
    schema = f"ev_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{scratch}/dw'")
    rows = read_table(spark, data_dir("sf0.001"), "dw_purchases")
    name = f"{schema}.purchase_events"
    C.drop_tables(spark, [name, "nowhere.nothing"])
    C.recreate_event_tables(spark, {name: rows})
    assert glob.glob(f"{scratch}/dw/purchase_events/event_month=*")
    C.recreate_event_tables(spark, {name: rows}, granularity)
    parts = {os.path.basename(p) for p in glob.glob(f"{scratch}/dw/purchase_events/*=*")}
    assert any(p.startswith(first) for p in parts) and {p.split("=")[0] for p in parts} == {first.split("=")[0]}
    assert Counter(map(str, spark.table(name).select(*rows.columns).collect())) == Counter(map(str, rows.collect()))
    kept = R.filter_period(spark.table(name), "2024-07-10", "2024-07-12")
    assert kept.count() == R.filter_period(rows, "2024-07-10", "2024-07-12").count()
    assert first.split("=")[0] in kept._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("]")[0]


def test_messages_with_line_breaks_come_back_whole(spark, scratch):
    data = [b'{"a":\n1}\n', b"", b"x\r", b"\n", b"\xff\n\xfe", b"plain", b"plain", b"YWJj"]  # made up for the test
    rows = spark.createDataFrame([(str(i), bytearray(d)) for i, d in enumerate(data)], "message_id string, data binary")
    rows.select("message_id", F.lit("2024-08-01T00:00:00Z").cast("timestamp").alias("publish_time"), "data").write.parquet(f"{scratch}/in")
    out = J.archive_raw(spark.readStream.schema(S.VISIT_MESSAGES).parquet(f"{scratch}/in"), scratch).await_done()
    got = J.read_archive(spark, out.archive).select(F.col("value").cast("binary")).collect()
    assert sorted(bytes(r[0]) for r in got) == sorted(data)
    assert [(r.messages, r.bytes) for r in J.archive_windows(spark, out.archive).collect()] == [(8, sum(map(len, data)))]
