"""Streaming jobs: raw archive, star ingest, per-minute counts, live page report.

Every job is a ``readStream`` DataFrame transformed with the same operators
as the batch jobs and written with its own checkpoint.  Sinks are
idempotent: a micro-batch writes under its own ``load_id`` (stream name plus
batch id) with dynamic partition overwrite, so a replayed micro-batch
replaces what it wrote before instead of adding duplicates.

``trigger`` defaults to ``availableNow``: process everything present, then
stop, which turns a job into a bounded, restartable run.  Pass e.g.
``{"processingTime": "1 minute"}`` to keep it running.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitstar import schemas as S
from visitstar.functions.text import decode_utf8, payload_text
from visitstar.functions.timeparse import utc_stamp, window_start
from visitstar.operators import star as ST
from visitstar.operators.validate import split_visits
from visitstar.sinks.tables import LOAD_ID, MONTH, overwrite_partitions, with_month
from visitstar.sources.readers import deal_evenly
from visitstar.streaming.messages import page_view_elements, unwrap_push_envelopes
from visitstar.streaming.tables import PARTITIONS, finish_merges, read_stream_table

log = logging.getLogger("visitstar.metrics")

EVENT_TABLES = ("pageview_events", "addtocart_events", "purchase_events")
AVAILABLE_NOW = {"availableNow": True}
# How the archive keeps messages with line breaks.
ENCODED = "base64"


def load_id(stream: str, batch_id: int | str) -> str:
    """Partition value of one micro-batch; zero-padded so it sorts by batch."""
    return f"{stream}-{batch_id:010d}" if isinstance(batch_id, int) else f"{stream}-{batch_id}"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The raw archive as (value, window_start): one message per row, with exactly its bytes.

    Only ``\\n`` ends a line, so a carriage return inside a message is kept;
    messages with line breaks of their own are stored in base64.
    """
    raw = spark.read.schema("value string, window string, form string").option("lineSep", "\n").text(path)
    value = F.when(F.col("form") == ENCODED, F.unbase64("value").cast("string")).otherwise(F.col("value"))
    return raw.select(value.alias("value"), F.to_timestamp("window", "yyyyMMdd'T'HHmmssX").alias("window_start"))


@dataclass
class StreamOutputs:
    """Folders one streaming job writes, and its running queries."""

    root: str
    tables: dict[str, str] = field(default_factory=dict)
    queries: list[StreamingQuery] = field(default_factory=list)
    archive: str | None = None
    finishers: list[Callable[[], None]] = field(default_factory=list)

    def merge(self, other: "StreamOutputs") -> "StreamOutputs":
        self.tables.update(other.tables)
        self.queries.extend(other.queries)
        self.finishers.extend(other.finishers)
        self.archive = self.archive or other.archive
        return self

    def await_done(self) -> "StreamOutputs":
        """Wait for bounded queries to stop, then close windows still open at the end."""
        for q in self.queries:
            q.awaitTermination()
        for q in self.queries:
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))
        for finish in self.finishers:
            finish()
        return self

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """One output; per-minute counts include the windows that were open at the last stop and haven't closed since."""
        rows = read_stream_table(spark, self.tables[name], name)
        if name != "realtime_events":
            return rows
        still_open = read_stream_table(spark, f"{self.root}/open_windows", "open_windows")
        return rows.unionByName(still_open.join(rows.select("timestamp"), "timestamp", "left_anti"))

    def counts(self, spark: SparkSession) -> DataFrame:
        """(output, rows) for every output, as read back; an empty output counts 0."""
        from visitstar.plans.batch import row_counts

        frames = {name: self.read(spark, name) for name in self.tables}
        if self.archive:
            frames["archive"] = read_archive(spark, self.archive)
        return row_counts(frames)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )


# --- visit lines from stream rows ---

def message_lines(messages: DataFrame) -> DataFrame:
    """Stream messages as visit lines; bytes that are not UTF-8 are rejected up front."""
    text = decode_utf8(F.col("data"))
    return messages.select(
        F.col("message_id").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        text.alias("line"),
        F.when(text.isNull(), F.lit(S.BAD_ENCODING)).alias("_prior"),
        payload_text(F.col("data")).alias("_payload"),
    )


def push_lines(requests: DataFrame) -> DataFrame:
    """Push requests as visit lines; a bad envelope or encoding is rejected up front
    with the request body as its payload."""
    unwrapped = unwrap_push_envelopes(requests, keep=("body",))
    return unwrapped.select(
        F.col("request_id").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
        F.col("reason").alias("_prior"),
        F.col("body").alias("_payload"),
    )


# --- star ingest ---

def ingest_batch(batch: DataFrame, batch_id: int, root: str, stream: str) -> None:
    """Split one micro-batch of visit lines and write its share of every table.

    All cores parse, also where the micro-batch is a single file; rows are then
    brought together again, so that a small micro-batch leaves few files.
    """
    lid = F.lit(load_id(stream, batch_id))
    split = split_visits(deal_evenly(batch), prior_reason=F.col("_prior")).persist()

    def together(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(LOAD_ID, lid).hint("rebalance", *PARTITIONS[name])

    try:
        overwrite_partitions(together(ST.sessions(split), "sessions"), f"{root}/sessions", [LOAD_ID])
        for name in EVENT_TABLES:
            rows = together(with_month(ST.STAR_BUILDERS[name](split)), name)
            rows = rows.sortWithinPartitions(MONTH, "session_key", "timestamp")
            overwrite_partitions(rows, f"{root}/{name}", [MONTH, LOAD_ID])
        letters = together(ST.dead_letters(split, visit_payload=F.col("_payload")), "dead_letters")
        overwrite_partitions(letters, f"{root}/dead_letters", [LOAD_ID])
    finally:
        split.unpersist()


def start_ingest(lines: DataFrame, root: str, stream: str, trigger: dict | None = None) -> StreamOutputs:
    """Append the star tables and dead letters from a stream of visit lines."""
    out = StreamOutputs(root=root)
    for name in ("sessions", *EVENT_TABLES, "dead_letters"):
        out.tables[name] = f"{root}/{name}"

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, batch_id, root, stream)

    finish_merges(lines.sparkSession, root)
    query = _writer(lines, f"{root}/_checkpoints/{stream}", trigger).foreachBatch(batch_fn).start()
    out.queries.append(query)
    return out


def run_ingest(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamOutputs:
    """Stream visit messages into the star tables and dead letters."""
    return start_ingest(message_lines(messages), root, "ingest", trigger)


def run_push_ingest(requests: DataFrame, root: str, trigger: dict | None = None) -> StreamOutputs:
    """Stream push deliveries into the star tables and dead letters."""
    return start_ingest(push_lines(requests), root, "push", trigger)


# --- raw archive ---

def archive_raw(messages: DataFrame, root: str, interval: int = 300, trigger: dict | None = None,
                shards: int = 1) -> StreamOutputs:
    """Archive every message's bytes unchanged, one per line, in a folder per window.

    A message that has line breaks itself is kept in base64, in a folder of its
    own within the window's.  The window's folder is the UTC start of the ``interval``-second window holding the
    publish time.  Rows are grouped by window (and spread over ``shards``
    writers per window by message id) before writing, so each micro-batch
    adds ``shards`` files per window at most.  The file sink's commit log
    makes a restart neither lose nor repeat messages.
    """
    path = f"{root}/archive"
    text = F.col("data").cast("string")
    broken = F.contains(text, F.lit("\n"))
    rows = messages.select(
        F.when(broken, F.regexp_replace(F.base64("data"), r"[\r\n]", "")).otherwise(text).alias("value"),
        F.when(broken, F.lit(ENCODED)).otherwise(F.lit("plain")).alias("form"),
        utc_stamp(window_start(F.col("publish_time"), interval)).alias("window"),
        F.pmod(F.xxhash64("message_id"), F.lit(max(shards, 1))).alias("_shard"),
    )
    # An explicit partition count keeps adaptive execution from folding a
    # backfill with many windows into one writer task.
    writers = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(writers, "window", "_shard").drop("_shard")
    query = (
        _writer(rows, f"{root}/_checkpoints/archive", trigger)
        .format("text").partitionBy("window", "form").option("path", path).start()
    )
    return StreamOutputs(root=root, queries=[query], archive=path)


def archive_windows(spark: SparkSession, path: str) -> DataFrame:
    """(window_start, messages, bytes) per non-empty archive window, as read back."""
    return read_archive(spark, path).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )


# --- per-minute page-view counts ---

def minute_counts(messages: DataFrame, lateness: str = "1 minute", time: str = "publish") -> DataFrame:
    """Streaming count of page-view elements per one-minute tumbling window.

    ``time`` is ``publish`` (the message's publish time: every element of a
    message lands in its minute) or ``event`` (each element's own timestamp;
    elements without one are skipped).  No validation; only rows whose text
    is one JSON object with an events array take part.
    """
    decoded = messages.select("publish_time", decode_utf8(F.col("data")).alias("value"))
    views = page_view_elements(decoded, "value")
    col = "publish_time" if time == "publish" else "event_time"
    if time != "publish":
        views = views.where(F.col("event_time").isNotNull())
    return (
        views.withWatermark(col, lateness)
        .groupBy(F.window(col, "60 seconds"))
        .count()
        .select(F.lit(S.PAGE_VIEW).alias("event_type"), "count", F.col("window.end").alias("timestamp"))
    )


def log_counts(rows: DataFrame) -> None:
    """Log each per-minute count; the driver holds one partition of them at a time."""
    for row in rows.select(F.to_json(F.struct(*S.REALTIME_EVENTS.fieldNames()))).toLocalIterator():
        log.info("stats:pageviews:%s", row[0])


def publish_metrics(messages: DataFrame, root: str, lateness: str = "1 minute", time: str = "publish",
                    trigger: dict | None = None, log_rows: bool = True,
                    stream: str = "metrics") -> StreamOutputs:
    """Append closed per-minute counts to ``realtime_events`` and log each row.

    Windows are emitted in append mode, i.e. once the watermark (latest time
    seen minus ``lateness``) has passed their end.  They are written under the
    batch's load id and logged as ``stats:pageviews:<row>``, as are windows
    still open at a stop, with their counts so far.

    When a bounded run ends, the windows still open in the state store are
    written to ``open_windows``, in place of those of the last stop.  A later
    run goes on counting them and publishes them once they close.
    """
    path = f"{root}/realtime_events"
    checkpoint = f"{root}/_checkpoints/{stream}"
    counts = minute_counts(messages, lateness, time)

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        lid = load_id(stream, batch_id)
        overwrite_partitions(df.select(*S.REALTIME_EVENTS.fieldNames()).withColumn(LOAD_ID, F.lit(lid)), path, [LOAD_ID])
        if log_rows:
            log_counts(read_stream_table(df.sparkSession, path, "realtime_events").where(F.col(LOAD_ID) == lid))

    query = _writer(counts, checkpoint, trigger).foreachBatch(batch_fn).start()
    spark = messages.sparkSession

    def keep_open_windows() -> None:
        try:
            state = spark.read.format("statestore").load(checkpoint)
            state.schema
        except Exception as err:
            if "STDS_" in str(err) and ("UNAVAILABLE" in str(err) or "NO_" in str(err)):
                return  # no batch with state was committed
            raise
        rows = state.select(
            F.lit(S.PAGE_VIEW).alias("event_type"),
            F.col("value.count").cast("bigint").alias("count"),
            F.col("key.window.end").alias("timestamp"),
            F.lit(stream).alias(LOAD_ID),
        )
        overwrite_partitions(rows, f"{root}/open_windows", [LOAD_ID])
        if log_rows:
            log_counts(rows)

    return StreamOutputs(root=root, tables={"realtime_events": path}, queries=[query],
                         finishers=[keep_open_windows])


# --- live report ---

def live_clicks_by_page(messages: DataFrame, root: str, trigger: dict | None = None,
                        stream: str = "live") -> StreamOutputs:
    """Page views per URL over the validated stream, kept current as data lands.

    Every micro-batch writes the whole report, one row per page, to one of two
    places in turn, so that readers always find a complete one and old reports
    don't pile up.
    """
    lines = message_lines(messages)
    split = split_visits(lines, prior_reason=F.col("_prior"))
    counts = ST.pageview_events(split).groupBy(F.col("page_url").alias("url")).agg(
        F.count(F.lit(1)).alias("visits"))
    path = f"{root}/live_clicks"

    def batch_fn(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumns({"batch": F.lit(batch_id).cast("long"), LOAD_ID: F.lit(load_id(stream, batch_id % 2))})
        overwrite_partitions(rows, path, [LOAD_ID])

    query = _writer(counts, f"{root}/_checkpoints/{stream}", trigger, mode="complete").foreachBatch(batch_fn).start()
    return StreamOutputs(root=root, tables={"live_clicks": path}, queries=[query])


def latest_clicks(spark: SparkSession, path: str) -> DataFrame:
    """The current count per page: the report of the latest batch."""
    rows = read_stream_table(spark, path, "live_clicks")
    latest = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == F.lit(latest)).select("url", "visits")


# --- the whole stream job ---

def run_stream(messages: DataFrame, root: str, lateness: str = "1 minute", interval: int = 300,
               trigger: dict | None = None) -> StreamOutputs:
    """Three queries over one message stream, each with its own checkpoint:
    the raw archive, the star ingest and the published per-minute counts."""
    out = archive_raw(messages, root, interval, trigger)
    out.merge(run_ingest(messages, root, trigger))
    out.merge(publish_metrics(messages, root, lateness, "publish", trigger))
    return out


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---


def _reference_sql():
    from visitstar.operators.validate import (
        MESSAGE_LINES_SQL,
        iso_time_sql,
        reject_summary_sql,
        routed_sql,
        split_counts_sql,
    )
    from visitstar.streaming.messages import PUSH_LINES_SQL

    views = """
WITH m AS (SELECT publish_time, try(decode(data)) AS value FROM visit_messages),
v AS (SELECT publish_time, value FROM m
      WHERE coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
        AND json_type(value, '$.events') = 'ARRAY'),
e AS (SELECT publish_time, unnest(json_extract(value, '$.events[*]')) AS el FROM v),
p AS (SELECT publish_time, el FROM e
      WHERE json_type(el, '$.event.event_type') = 'VARCHAR'
        AND json_extract_string(el, '$.event.event_type') = 'page_view')
"""
    minute = "to_timestamp((floor(epoch_us({t}) / 60000000) + 1) * 60)"
    per_minute = (views + f"SELECT 'page_view' AS event_type, count(*) AS count, "
                  f"{minute.format(t='publish_time')} AS \"timestamp\" FROM p GROUP BY 3")
    event_time = iso_time_sql("json_extract_string(el, '$.event.timestamp')")
    per_event_minute = (views + f", q AS (SELECT {event_time} AS t FROM p "
                        f"WHERE json_type(el, '$.event.timestamp') = 'VARCHAR') "
                        f"SELECT 'page_view' AS event_type, count(*) AS count, {minute.format(t='t')} AS \"timestamp\" "
                        f"FROM q WHERE t IS NOT NULL GROUP BY 3")
    archive = ("SELECT to_timestamp(floor(epoch_us(publish_time) / 300000000) * 300) AS window_start, "
               "count(*) AS messages, sum(octet_length(data)) AS bytes FROM visit_messages GROUP BY 1")
    live = (f"SELECT json_extract_string(el, '$.event.details.page_url') AS url, count(*) AS visits "
            f"FROM ({routed_sql(MESSAGE_LINES_SQL)}) WHERE route = 'page_view' GROUP BY 1")
    ingest = split_counts_sql(MESSAGE_LINES_SQL, with_lake=False)
    stream = (f"SELECT * FROM ({ingest}) UNION ALL SELECT 'archive', count(*) FROM visit_messages "
              f"UNION ALL SELECT 'realtime_events', count(*) FROM ({per_minute})")
    return {
        "PAGEVIEWS_PER_MINUTE_SQL": per_minute,
        "PAGEVIEWS_PER_MINUTE_EVENT_TIME_SQL": per_event_minute,
        "ARCHIVE_RAW_SQL": archive,
        "LIVE_CLICKS_BY_PAGE_SQL": live,
        "RUN_INGEST_SQL": ingest,
        "STREAM_REJECT_SUMMARY_SQL": reject_summary_sql(MESSAGE_LINES_SQL),
        "RUN_STREAM_SQL": stream,
        "RUN_PUSH_INGEST_SQL": split_counts_sql(PUSH_LINES_SQL, with_lake=False),
    }


_REFERENCE = _reference_sql()
PAGEVIEWS_PER_MINUTE_SQL = _REFERENCE["PAGEVIEWS_PER_MINUTE_SQL"]
PAGEVIEWS_PER_MINUTE_EVENT_TIME_SQL = _REFERENCE["PAGEVIEWS_PER_MINUTE_EVENT_TIME_SQL"]
PUBLISH_METRICS_SQL = PAGEVIEWS_PER_MINUTE_SQL
ARCHIVE_RAW_SQL = _REFERENCE["ARCHIVE_RAW_SQL"]
LIVE_CLICKS_BY_PAGE_SQL = _REFERENCE["LIVE_CLICKS_BY_PAGE_SQL"]
RUN_INGEST_SQL = _REFERENCE["RUN_INGEST_SQL"]
STREAM_REJECT_SUMMARY_SQL = _REFERENCE["STREAM_REJECT_SUMMARY_SQL"]
RUN_STREAM_SQL = _REFERENCE["RUN_STREAM_SQL"]
RUN_PUSH_INGEST_SQL = _REFERENCE["RUN_PUSH_INGEST_SQL"]
