"""Corrections of stored tables: one month loaded anew, and users erased.

Both may stop at any point; the same call again completes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar import schemas as S
from visitstar.functions.jsonvalue import as_string, field, parse_json_object
from visitstar.functions.timeparse import utc_month
from visitstar.operators import star as ST
from visitstar.operators import validate as V
from visitstar.plans.batch import EVENT_CLUSTER, EVENT_TABLES, ROUTE_OF, BatchOutputs, part, run_batch, stage_split
from visitstar.sinks.tables import MONTH, overwrite_table

VERSION = "version"


def reload_month(spark: SparkSession, lines: DataFrame, root: str, month: str) -> None:
    """Replace the events of one UTC month (``yyyy-MM``) by what the backlog gives for it.

    ``root`` holds the star tables, the event tables partitioned by month.  Only
    the month's own partition is written, also where the backlog has no events
    for it.  Sessions are kept, and those that the month's events lack are added.
    """
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written yyyy-MM, not {month!r}")
    split = stage_split(spark, lines, root)
    # Sessions come first, so that no event is ever without one.
    events = part(split, *ROUTE_OF.values()).where(utc_month(F.col("timestamp")) == month)
    stored = spark.read.schema(S.SESSIONS).parquet(f"{root}/sessions")
    names = S.SESSIONS.fieldNames()
    one = events.groupBy("session_key").agg(F.min(F.struct(*names[1:])).alias("visit")).select("session_key", "visit.*")
    missing = one.join(stored.select("session_key"), "session_key", "left_anti").select(*names)
    if not missing.isEmpty():
        missing.write.mode("append").parquet(f"{root}/sessions")
    for name in EVENT_TABLES:
        rows = ST.STAR_BUILDERS[name](part(split, ROUTE_OF[name])).where(utc_month(F.col("timestamp")) == month)
        overwrite_table(rows, f"{root}/{name}/{MONTH}={month}", cluster_by=EVENT_CLUSTER, tiebreak=["timestamp"])


def _versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {VERSION} long").parquet(path)


def read_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the backlog stored under ``root``."""
    last = _versions(spark, f"{root}/backlog_versions", "lines long").agg(F.max(VERSION)).first()[0]
    return _versions(spark, f"{root}/backlog", "source_file string, line_no long, line string").where(F.col(VERSION) == last).drop(VERSION)


def store_backlog(spark: SparkSession, lines: DataFrame, root: str, version: int = 1) -> None:
    """Store lines as a version of the backlog; it counts from the moment when its single row in ``backlog_versions`` is there."""
    path = f"{root}/backlog/{VERSION}={version}"
    overwrite_table(lines.select("source_file", "line_no", "line"), path, cluster_by=["source_file", "line_no"])
    count = spark.read.schema(S.VISIT_LINES).parquet(path).agg(F.count(F.lit(1)).alias("lines"))
    overwrite_table(count.coalesce(1), f"{root}/backlog_versions/{VERSION}={version}")


def lines_of_others(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Lines that don't belong to any of the ``users`` (one column ``user_id``).

    A JSON object belongs to its ``user_id``.  A damaged line belongs to every
    user whose id stands in it between double quotes.
    """
    V.last_key_wins(lines.sparkSession)
    users = users.select(F.col("user_id").alias("_user")).where("_user IS NOT NULL")
    doc = lines.withColumn("_doc", parse_json_object(F.col("line")))
    quoted = F.split("line", '"', -1)
    within = F.when(F.col("_doc").isNull() & (F.size(quoted) > 2), F.slice(quoted, 2, F.greatest(F.size(quoted) - 2, F.lit(0))))
    named = doc.select(*lines.columns, as_string(field(F.col("_doc"), "$.user_id")).alias("_owner"))
    # Exploding a column by name would add a filter on it, which parses each line several times more.
    damaged = doc.select("source_file", "line_no", F.explode(within).alias("_user"))
    found = damaged.join(users, "_user", "left_semi").select(F.col("source_file").alias("_file"), F.col("line_no").alias("_no"))
    others = named.join(users, F.col("_owner") == F.col("_user"), "left_anti")
    return others.join(found, (F.col("source_file") == F.col("_file")) & (F.col("line_no") == F.col("_no")), "left_anti").select(*lines.columns)


def erase_users(spark: SparkSession, users: DataFrame, root: str) -> BatchOutputs:
    """Erase ``users`` (one column ``user_id``) from the backlog stored under ``root`` and from all that ``run_batch`` built there.

    The remaining lines become a new version of the backlog, the files of all
    earlier versions are replaced by empty ones, and every output is built anew;
    dead letters of earlier runs go too.  ``users`` must not be read from
    ``root``.  As this reads the whole backlog, collect requests and erase many
    users at once.
    """
    last = _versions(spark, f"{root}/backlog_versions", "lines long").agg(F.max(VERSION)).first()[0]
    store_backlog(spark, lines_of_others(read_backlog(spark, root), users), root, last + 1)
    stored = _versions(spark, f"{root}/backlog", "line string").where(F.col(VERSION) <= last)
    for row in stored.select(VERSION).distinct().collect():
        overwrite_table(spark.createDataFrame([], S.VISIT_LINES), f"{root}/backlog/{VERSION}={row[0]}")
    return run_batch(spark, read_backlog(spark, root), root, replace_letters=True)


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

def reload_month_sql(month: str) -> str:
    """Rows per table and month once the month is reloaded."""
    stored = {"pageview_events": "dw_pageviews", "addtocart_events": "dw_cart_adds", "purchase_events": "dw_purchases"}
    month_of = lambda time: f"strftime(timezone('UTC', {time}), '%Y-%m')"
    others = " UNION ALL ".join(f"SELECT '{name}' AS t, {month_of('"timestamp"')} AS m FROM {table}" for name, table in stored.items())
    names = " ".join(f"WHEN '{route}' THEN '{name}'" for name, route in ROUTE_OF.items())
    return f"""
WITH r AS (SELECT * FROM ({V.routed_sql(V.BACKLOG_LINES_SQL)}) WHERE route <> 'invalid' AND {month_of('event_time')} = '{month}'),
k AS (SELECT DISTINCT session_key FROM r JOIN ({ST.WITH_SESSION_KEY_SQL}) USING (source_file, line_no)),
o AS (SELECT t, m FROM ({others}) WHERE m IS DISTINCT FROM '{month}' UNION ALL SELECT CASE route {names} END, '{month}' FROM r
      UNION ALL SELECT 'sessions', NULL FROM dw_sessions
      UNION ALL SELECT 'sessions', NULL FROM k WHERE session_key NOT IN (SELECT session_key FROM dw_sessions))
SELECT t AS table_name, m AS month, count(*) AS rows FROM o GROUP BY t, m
"""


def erase_users_sql(users: str) -> str:
    """Rows per output before and after the users that the query ``users`` gives are erased."""
    others = f"""{V.BACKLOG_LINES_SQL} l WHERE NOT EXISTS (SELECT 1 FROM ({users}) u WHERE
      CASE WHEN coalesce(json_valid(l.line), false) AND try(json_type(l.line)) = 'OBJECT'
           THEN json_type(l.line, '$.user_id') = 'VARCHAR' AND json_extract_string(l.line, '$.user_id') = u.user_id
           ELSE contains(l.line, '"' || u.user_id || '"') END)"""
    counts = lambda lines: f"{V.split_counts_sql(lines, with_lake=True)} UNION ALL SELECT 'backlog', count(*) FROM ({lines})"
    return f"""
SELECT output, b.rows AS rows_before, a.rows AS rows_after
FROM ({counts(V.BACKLOG_LINES_SQL)}) b JOIN ({counts(others)}) a USING (output)
"""
