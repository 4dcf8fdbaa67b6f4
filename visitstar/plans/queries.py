"""Named queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<folder>/<name>.parquet``:
``visit_lines`` (the JSON-lines backlog), ``visit_messages`` (the visit
stream), ``push_requests`` (push deliveries), ``lake_visits`` (the nested
lake) and the stored star tables ``dw_sessions``, ``dw_pageviews``,
``dw_cart_adds`` and ``dw_purchases``.

Queries that write (rebuilds, stream runs, tables whose layout matters) do
so in a fresh folder under the session's shared work folder and return what
they wrote, read back.  Stream queries replay a stored table as a stream and
run until all of it has been processed.
"""

from __future__ import annotations

import secrets
from functools import cache, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar import schemas as S
from visitstar.config import new_work_dir
from visitstar.operators import journeys as JO
from visitstar.operators import lake as L
from visitstar.operators import quality as Q
from visitstar.operators import reports as R
from visitstar.operators import star as ST
from visitstar.operators import users as U
from visitstar.operators import validate as V
from visitstar.operators.fields import field_types as field_types_of
from visitstar.operators.propensity import learn_propensity, score_propensity
from visitstar.operators.sharing import pseudonymised
from visitstar.plans import batch as B
from visitstar.plans import corrections as CO
from visitstar.plans import incremental as I
from visitstar.sinks import catalog as C
from visitstar.sinks.tables import MONTH, PERIODS, new_run_id, overwrite_table, write_dead_letters
from visitstar.sources.readers import read_table, spread, stream_table
from visitstar.streaming import jobs as J
from visitstar.streaming.messages import decode_visit_messages as _decode
from visitstar.streaming.messages import unwrap_push_envelopes as _unwrap
from visitstar.streaming.tables import merge_tables, read_stream_table

# Default report period: [start, end) in UTC days, spanning two months.
PERIOD_START = "2024-07-15"
PERIOD_END = "2024-08-15"
# Lateness allowance for stream windows; covers the two-hour arrival delays
# the stream is known to have.
STREAM_LATENESS = "3 hours"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _lines(spark, folder):
    return spread(_t(spark, folder, "visit_lines"))


def _lake(spark, folder):
    return _t(spark, folder, "lake_visits")


def _pv(spark, folder):
    return _t(spark, folder, "dw_pageviews")


def _sessions(spark, folder):
    return _t(spark, folder, "dw_sessions")


def _cart(spark, folder):
    return _t(spark, folder, "dw_cart_adds")


def _purchases(spark, folder):
    return _t(spark, folder, "dw_purchases")


def _messages_stream(spark, folder):
    return stream_table(spark, folder, "visit_messages", S.VISIT_MESSAGES)


# --- backlog: validation and the star split ---

def validate_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per backlog line: NULL reason when accepted, else the first failing rule."""
    return V.validate_visits(_lines(spark, folder))


def with_session_key(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 surrogate session key of every accepted backlog line."""
    return V.with_session_key(_lines(spark, folder))


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Route of every event of accepted visits: a star table, or invalid with a reason."""
    return V.route_events(_lines(spark, folder))


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions star table from the backlog: one row per accepted visit."""
    return ST.sessions(V.split_visits(_lines(spark, folder)))


def _written_event_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    root = new_work_dir(spark, name)
    df = ST.STAR_BUILDERS[name](V.split_visits(_lines(spark, folder)))
    B.write_event_table(df, f"{root}/{name}", B.EVENT_CLUSTER)
    return spark.read.parquet(f"{root}/{name}").select(*S.STAR_TABLES[name].fieldNames())


def pageview_events(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view star table from the backlog, written partitioned by month and read back."""
    return _written_event_table(spark, folder, "pageview_events")


def addtocart_events(spark: SparkSession, folder: str) -> DataFrame:
    """Cart-addition star table from the backlog, written partitioned by month and read back."""
    return _written_event_table(spark, folder, "addtocart_events")


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase star table from the backlog, written partitioned by month and read back."""
    return _written_event_table(spark, folder, "purchase_events")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected visits and events of the backlog, written to a new folder for this run."""
    root = new_work_dir(spark, "dead_letters")
    path = write_dead_letters(ST.dead_letters(V.split_visits(_lines(spark, folder))), root, new_run_id())
    return spark.read.schema(S.DEAD_LETTERS).json(path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected visits and events of the backlog per level and reason."""
    return ST.reject_summary(V.split_visits(_lines(spark, folder)))


def row_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Laws that the split loses and invents no line and no event."""
    return ST.row_conservation(V.split_visits(_lines(spark, folder)))


def repeated_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog line texts that occur more than once, with copies and files."""
    return Q.repeated_visits(_lines(spark, folder))


# --- batch rebuilds ---

def run_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild lake, star tables and dead letters from the backlog; rows per output."""
    out = B.run_batch(spark, _lines(spark, folder), new_work_dir(spark, "run_batch"))
    return out.counts(spark)


def run_elt(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-style rebuild (inferred lake, SHA-1 star tables); rows per output."""
    out = B.run_elt(spark, _lines(spark, folder), new_work_dir(spark, "run_elt"))
    return out.counts(spark)


def load_lake_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog into the lake with a schema inferred from the data, replacing it."""
    root = new_work_dir(spark, "lake_inferred")
    overwrite_table(L.load_lake_inferred(_lines(spark, folder)), f"{root}/lake")
    return spark.read.parquet(f"{root}/lake")


def run_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog in three runs, as its files arrive; the ledger of loaded files."""
    root = new_work_dir(spark, "run_incremental")
    lines = _lines(spark, folder)
    for arrived in range(3):
        loaded = I.run_incremental(spark, lines.where(F.pmod(F.xxhash64("source_file"), F.lit(3)) <= arrived), root)
    return loaded.read("ledger").select("source_file", *I.COUNTS)


def recover_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog, then bring rejected events whose damage can be undone into the star tables; the recovered events."""
    root = new_work_dir(spark, "recover_events")
    I.run_incremental(spark, _lines(spark, folder), root)
    return I.recover_events(spark, _lines(spark, folder), root)


RELOADED = "2024-07"


def reload_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star tables, then reload one month of the event tables from the backlog; rows per table and month."""
    root = new_work_dir(spark, "reload_month")
    overwrite_table(_sessions(spark, folder), f"{root}/sessions")
    events = {"pageview_events": _pv(spark, folder), "addtocart_events": _cart(spark, folder), "purchase_events": _purchases(spark, folder)}
    for name, rows in events.items():
        B.write_event_table(rows, f"{root}/{name}", B.EVENT_CLUSTER)
    CO.reload_month(spark, _lines(spark, folder), root, RELOADED)
    months = [spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias("table_name"), F.col(MONTH).cast("string").alias("month")) for name in events]
    sessions = spark.read.parquet(f"{root}/sessions").select(F.lit("sessions").alias("table_name"), F.lit(None).cast("string").alias("month"))
    return reduce(DataFrame.unionByName, months, sessions).groupBy("table_name", "month").agg(F.count(F.lit(1)).alias("rows"))


# Users who ask to be erased, for the ready-made query.
ERASED = "user_id LIKE '%7'"


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store the backlog, build all outputs, then erase the users whose id ends in 7; rows per output before and after."""
    root = new_work_dir(spark, "erase_users")
    CO.store_backlog(spark, _lines(spark, folder), root)
    built = B.run_batch(spark, CO.read_backlog(spark, root), root)
    overwrite_table(built.read(spark, "sessions").where(ERASED).select("user_id").distinct(), f"{root}-requests")
    count = lambda out: {**{r.output: r.rows for r in out.counts(spark).collect()}, "backlog": CO.read_backlog(spark, root).count()}
    before = count(built)
    after = count(CO.erase_users(spark, spark.read.parquet(f"{root}-requests"), root))
    return spark.createDataFrame([(name, n, after[name]) for name, n in before.items()], "output string, rows_before long, rows_after long")


def recreate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the event tables by month, then drop them and create them by day; rows per day."""
    root = new_work_dir(spark, "recreate_tables")
    schema = f"events_{root.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{root}'")
    tables = {f"{schema}.pageview_events": _pv(spark, folder), f"{schema}.addtocart_events": _cart(spark, folder),
              f"{schema}.purchase_events": _purchases(spark, folder)}
    C.recreate_event_tables(spark, tables, "MONTH")
    C.recreate_event_tables(spark, tables, "DAY")
    parts = [spark.table(name).select(F.lit(name.split(".")[1]).alias("table_name"), PERIODS["DAY"][0]) for name in tables]
    day = F.concat(F.col(PERIODS["DAY"][0]).cast("string"), F.lit("T00:00:00Z")).cast("timestamp")
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", day.alias("period")).agg(F.count(F.lit(1)).alias("rows"))


OFFERED = {"lake.visits": "lake_visits", "dw.sessions": "dw_sessions", "dw.pageview_events": "dw_pageviews",
           "dw.addtocart_events": "dw_cart_adds", "dw.purchase_events": "dw_purchases"}


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lake and the star tables, offer them under lasting names, and count rows and NULLs of each column in SQL."""
    root = new_work_dir(spark, "register_tables")
    parts = []
    for name, table in OFFERED.items():
        rows = _t(spark, folder, table)
        overwrite_table(rows, f"{root}/{name}")
        C.offer_table(spark, name, f"{root}/{name}", rows.schema)
        nulls = ", ".join(f"'{c}', count(*) - count(`{c}`)" for c in rows.columns)
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS rows, map({nulls}) AS nulls FROM {name}")
    counts = " UNION ALL ".join(parts)
    return spark.sql(f"SELECT table_name, column_name, rows, n AS nulls FROM ({counts}) LATERAL VIEW explode(nulls) AS column_name, n")


def star_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored per month partition of each event table, as read back."""
    return B.star_partitions(spark, _lines(spark, folder), new_work_dir(spark, "star_partitions"))


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Replay: archive the message stream, then rebuild every batch output from
    the backlog and that archive read back; rows per output."""
    root = new_work_dir(spark, "rebuild_from_archive")
    archived = J.archive_raw(_messages_stream(spark, folder), f"{root}/stream").await_done()
    archive = J.read_archive(spark, archived.archive).select(
        F.lit("archive").alias("source_file"), F.col("value").cast("binary").alias("data"))
    out = B.rebuild_from_archive(spark, _lines(spark, folder), archive, f"{root}/batch")
    return out.counts(spark)


# --- the lake ---

def _written_elt(spark, df: DataFrame, name: str, partition: bool) -> DataFrame:
    root = new_work_dir(spark, f"elt_{name}")
    path = f"{root}/{name}"
    if partition:
        B.write_event_table(df, path, L.ELT_CLUSTER)
    else:
        overwrite_table(df, path, cluster_by=B.SESSION_CLUSTER)
    return spark.read.parquet(path).select(*df.columns)


def elt_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-profile sessions from the lake (SHA-1 key), written clustered and read back."""
    return _written_elt(spark, L.elt_sessions(_lake(spark, folder)), "sessions", False)


def elt_pageview_events(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-profile page views from the lake, written by month, clustered by session id."""
    return _written_elt(spark, L.elt_pageview_events(_lake(spark, folder)), "pageview_events", True)


def elt_addtocart_events(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-profile cart additions from the lake, written by month, clustered by session id."""
    return _written_elt(spark, L.elt_addtocart_events(_lake(spark, folder)), "addtocart_events", True)


def elt_purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-profile purchases from the lake with amounts rounded to cents."""
    return _written_elt(spark, L.elt_purchase_events(_lake(spark, folder)), "purchase_events", True)


def unnest_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event element of the nested lake."""
    return L.unnest_events(_lake(spark, folder))


def cart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten cart-addition events of the lake."""
    return L.cart_preview(_lake(spark, folder), 10)


def visits_by_page_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per URL computed on the nested lake."""
    return L.visits_by_page_lake(_lake(spark, folder))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """What each user viewed, put in the cart, ordered and spent, and when they were seen."""
    return U.user_activity(_lake(spark, folder))


def returning_users(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each starting week are active in the weeks after."""
    return U.returning_users(_lake(spark, folder))


# --- reports over the star tables ---

def visits_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per URL, most viewed first."""
    return R.visits_by_page(_pv(spark, folder))


def visits_by_page_with_total(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per URL plus a grand-total row."""
    return R.visits_by_page_with_total(_pv(spark, folder))


def visits_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per device type of their session."""
    return R.visits_by_device(_pv(spark, folder), _sessions(spark, folder))


def visits_by_device_with_total(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per device type plus a grand-total row."""
    return R.visits_by_device_with_total(_pv(spark, folder), _sessions(spark, folder))


def visits_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per UTC day."""
    return R.visits_over_time(_pv(spark, folder))


def join_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Page views with their session's attributes, one session row per key."""
    return R.join_sessions(_pv(spark, folder), _sessions(spark, folder))


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Page views of the default report period."""
    return R.filter_period(_pv(spark, folder), PERIOD_START, PERIOD_END)


def dashboard_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic page of the dashboard for the default period."""
    return R.dashboard_traffic(_pv(spark, folder), _sessions(spark, folder), PERIOD_START, PERIOD_END)


def dashboard_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales page of the dashboard for the default period."""
    return R.dashboard_sales(_cart(spark, folder), _purchases(spark, folder), PERIOD_START, PERIOD_END)


def busiest_session_key(pageviews: DataFrame) -> str | None:
    """The session key with the most page views (smallest key on ties)."""
    row = (
        pageviews.groupBy("session_key").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("session_key")).select("session_key").first()
    )
    return None if row is None else row[0]


def session_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline of the session with the most page views."""
    pv = _pv(spark, folder)
    return R.session_timeline(pv, _cart(spark, folder), _purchases(spark, folder), busiest_session_key(pv))


def popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cart additions and units per product name."""
    return R.popular_items(_cart(spark, folder))


def popular_items_top15(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen most added products plus one Others bar."""
    return R.popular_items_top(_cart(spark, folder), 15)


def unnest_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchased line item."""
    return R.unnest_items(_purchases(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per item category."""
    return R.sales_by_category(_purchases(spark, folder))


def sales_by_category_with_total(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per item category plus a grand-total row."""
    return R.sales_by_category_with_total(_purchases(spark, folder))


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per product id."""
    return R.sales_by_product(_purchases(spark, folder))


def revenue_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and item revenue per UTC day."""
    return R.revenue_over_time(_purchases(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per day that viewed, added to the cart and purchased."""
    return R.conversion_funnel(_pv(spark, folder), _cart(spark, folder), _purchases(spark, folder))


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Where visitors go from each page, and where they leave."""
    return JO.page_flow(_pv(spark, folder))


def revenue_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue per outside host that brought the visitor."""
    return JO.revenue_sources(_pv(spark, folder), _purchases(spark, folder))


def automated_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that programs drive, and how they show it."""
    return JO.automated_traffic(_sessions(spark, folder), _pv(spark, folder))


# Sessions from here on are scored by what those before it did.
CUTOFF = "2024-08-01"


@cache
def _own_secret() -> str:
    """A random secret for this process."""
    return secrets.token_hex(32)


def share_tables(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write copies of the star tables with pseudonyms; the copied sessions. Without a ``secret``, a random one of this process is used."""
    root = new_work_dir(spark, "share_tables")
    secret = secret or _own_secret()
    rows = {"pageview_events": _pv(spark, folder), "addtocart_events": _cart(spark, folder), "purchase_events": _purchases(spark, folder)}
    for name, events in rows.items():
        B.write_event_table(pseudonymised(events, secret), f"{root}/{name}", ["session_pseudonym"])
    overwrite_table(pseudonymised(_sessions(spark, folder), secret), f"{root}/sessions")
    return spark.read.parquet(f"{root}/sessions").select("session_pseudonym", "user_pseudonym", "device_type")


# --- data quality ---

def field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the backlog's documents with the types of their values."""
    return field_types_of(_lines(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog lines that are more than a day older than their file, per day of delay."""
    return Q.late_arrivals(V.split_visits(_lines(spark, folder)))


def session_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids reused by several users or devices."""
    return Q.session_id_collisions(_sessions(spark, folder))


def amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with float noise in the amount or an amount unlike its items."""
    return Q.amount_audit(_purchases(spark, folder))


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Page and device totals, and the fan-out of a naive sessions join."""
    return Q.reconcile_totals(_pv(spark, folder), _sessions(spark, folder))


def star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, duplicates, orphans and NULL times of each stored star table."""
    return Q.star_integrity(_sessions(spark, folder), _pv(spark, folder), _cart(spark, folder),
                            _purchases(spark, folder))


# --- streams ---

def unwrap_push_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Visit text of every push request, or the reason it could not be had."""
    return _unwrap(_t(spark, folder, "push_requests"))


def decode_visit_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the messages, decode their bytes as UTF-8, and read the result back."""
    root = new_work_dir(spark, "decode_visit_messages")
    decoded = _decode(_messages_stream(spark, folder))
    query = (
        decoded.writeStream.format("parquet").option("path", f"{root}/decoded")
        .option("checkpointLocation", f"{root}/_checkpoints/decode").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema("message_id string, publish_time timestamp, value string, reason string") \
        .parquet(f"{root}/decoded")


def _minute_counts(spark, folder, time: str) -> DataFrame:
    root = new_work_dir(spark, f"pageviews_per_minute_{time}")
    out = J.publish_metrics(_messages_stream(spark, folder), root, STREAM_LATENESS, time,
                            log_rows=False).await_done()
    return out.read(spark, "realtime_events").select(*S.REALTIME_EVENTS.fieldNames())


def pageviews_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per minute of message publish time over the whole stream."""
    return _minute_counts(spark, folder, "publish")


def pageviews_per_minute_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per minute of the events' own timestamps over the whole stream."""
    return _minute_counts(spark, folder, "event")


def publish_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish closed per-minute counts to realtime_events (and the log); read it back."""
    root = new_work_dir(spark, "publish_metrics")
    out = J.publish_metrics(_messages_stream(spark, folder), root, STREAM_LATENESS).await_done()
    return out.read(spark, "realtime_events").select(*S.REALTIME_EVENTS.fieldNames())


def archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the message stream in five-minute folders; messages and bytes per window."""
    root = new_work_dir(spark, "archive_raw")
    out = J.archive_raw(_messages_stream(spark, folder), root, 300).await_done()
    return J.archive_windows(spark, out.archive)


def live_clicks_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Live page views per URL over the validated stream; the final counts."""
    root = new_work_dir(spark, "live_clicks_by_page")
    out = J.live_clicks_by_page(_messages_stream(spark, folder), root).await_done()
    return J.latest_clicks(spark, out.tables["live_clicks"])


def run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the messages into the star tables and dead letters; rows per output."""
    root = new_work_dir(spark, "run_ingest")
    return J.run_ingest(_messages_stream(spark, folder), root).await_done().counts(spark)


def compact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the messages in several micro-batches with a merge of the tables' files halfway and at the end; files and rows per table."""
    root = new_work_dir(spark, "compact_tables")
    messages = _t(spark, folder, "visit_messages")
    arriving = spark.readStream.schema(S.VISIT_MESSAGES).option("maxFilesPerTrigger", "1")
    for half in range(2):
        some = messages.where(F.pmod(F.xxhash64("message_id"), F.lit(2)) == half)
        some.repartition(4).write.mode("append").parquet(f"{root}/messages")
        J.run_ingest(arriving.parquet(f"{root}/messages"), root).await_done()
        merges = merge_tables(spark, root, tuple(S.STAR_TABLES))
    rows = B.row_counts({m.table_name: read_stream_table(spark, f"{root}/{m.table_name}", m.table_name) for m in merges})
    files = spark.createDataFrame(merges, "table_name string, files_before long, files_after long")
    return rows.withColumnRenamed("output", "table_name").join(files, "table_name").select("table_name", "rows", "files_before", "files_after")


def run_push_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream push deliveries into the star tables and dead letters; rows per output."""
    root = new_work_dir(spark, "run_push_ingest")
    requests = stream_table(spark, folder, "push_requests", S.PUSH_REQUESTS)
    return J.run_push_ingest(requests, root).await_done().counts(spark)


def stream_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of the stream ingest per level and reason."""
    root = new_work_dir(spark, "stream_reject_summary")
    out = J.run_ingest(_messages_stream(spark, folder), root).await_done()
    return out.read(spark, "dead_letters").groupBy("level", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def run_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stream job (archive, ingest, per-minute metrics); rows per output."""
    root = new_work_dir(spark, "run_stream")
    out = J.run_stream(_messages_stream(spark, folder), root, lateness="1 minute").await_done()
    return out.counts(spark)
