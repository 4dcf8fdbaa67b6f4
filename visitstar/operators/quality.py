"""Data-quality checks over the backlog and the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.functions.money import has_float_noise, to_cents


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row.

    The frames are stacked (each fills only its own columns) and folded with
    ``max``, which avoids joining single rows on a constant.
    """
    stacked = one_row_frames[0]
    for frame in one_row_frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def amount_audit(purchases: DataFrame) -> DataFrame:
    """Purchases whose amount has float noise or differs from the sum of its items.

    ``items_cents`` sums round(price x 100) x quantity over the items (0 for
    none); it is NULL when items is NULL or an item lacks price or quantity.
    """
    items_cents = F.aggregate(
        "items",
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, it: (acc + to_cents(it["price"]).cast("decimal(19,0)") * it["quantity"].cast("decimal(18,0)")).cast("decimal(38,0)"),
    ).try_cast("bigint")
    audited = purchases.select(
        "session_key", "order_id", "timestamp", "amount",
        items_cents.alias("items_cents"),
        has_float_noise(F.col("amount")).alias("noisy"),
    ).withColumn(
        "mismatch",
        F.col("amount").isNull() | F.col("items_cents").isNull()
        | ~to_cents(F.col("amount")).eqNullSafe(F.col("items_cents")),  # also when the amount has no cents in 64 bits
    )
    return audited.where(F.col("noisy") | F.col("mismatch")).select(
        "session_key", "order_id", "timestamp", "amount", "items_cents", "noisy", "mismatch")


def session_id_collisions(sessions: DataFrame) -> DataFrame:
    """Session ids used with more than one surrogate key (several users or devices).

    Distinct counts ignore repeated and replayed rows.  Spark plans the two
    distinct counts as one expanded aggregation: rows are first reduced per
    (session_id, key) and (session_id, user), then counted per session_id
    with partial counts, so a heavily reused id sends one row per task to
    its final group.
    """
    return (
        sessions.groupBy("session_id")
        .agg(F.count_distinct("session_key").alias("keys"), F.count_distinct("user_id").alias("users"))
        .where(F.col("keys") > 1)
        .orderBy(F.desc("keys"), F.asc("session_id"))
    )


def reconcile_totals(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Page and device totals side by side, and the fan-out of a naive join.

    The naive join is never materialised: page views and session rows are
    each counted per key, and the fan-out is the sum of their products (a
    key unknown to sessions counts once).
    """
    from visitstar.operators.reports import _device_counts, visits_by_page

    per_key = pageviews.groupBy("session_key").agg(F.count(F.lit(1)).alias("views"))
    session_rows = sessions.groupBy("session_key").agg(F.count(F.lit(1)).alias("rows"))
    fanout = per_key.join(session_rows, "session_key", "left").agg(
        F.sum("views").alias("pageviews"),
        F.sum(F.col("views") * F.coalesce(F.col("rows"), F.lit(1))).alias("fanout"),
    )
    by_page = visits_by_page(pageviews).agg(F.sum("visits").alias("by_page"))
    by_device = _device_counts(per_key, sessions).agg(F.sum("visits").alias("by_device"))
    totals = side_by_side(fanout, by_page, by_device).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("pageviews", "by_page", "by_device", "fanout")])
    return totals.withColumn(
        "agree", (F.col("by_page") == F.col("pageviews")) & (F.col("by_device") == F.col("pageviews")))


def repeated_visits(lines: DataFrame) -> DataFrame:
    """Line texts that occur twice or more (blank lines left out).

    Lines are grouped by their SHA-256 rather than their text, so the shuffle
    carries 64 characters per row instead of lines that can be kilobytes
    long.  Counting per (hash, file) first keeps the distinct-file count a
    plain count.
    """
    keyed = lines.where(F.trim(F.col("line"), F.lit(" \t\r\n")) != "").select(
        F.sha2(F.col("line"), 256).alias("line_sha256"), "source_file")
    per_file = keyed.groupBy("line_sha256", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line_sha256")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") > 1)
    )


def _table_checks(df: DataFrame, session_keys: DataFrame | None) -> DataFrame:
    """(rows, duplicate_rows, orphan_rows, null_timestamps) of one star table.

    Everything is derived from one count per distinct row (rows equal in
    every column, NULLs equal): duplicates and NULL times directly, orphans
    from those counts summed per key and anti-joined to the session keys.
    The orphan branch works on per-key sums, so the hot probe key is one row
    in the anti-join; joining the per-row counts instead would carry all of
    its rows into one join task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    has_time = "timestamp" in df.columns
    totals = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        (F.coalesce(F.sum(F.when(F.col("timestamp").isNull(), F.col("_n"))), F.lit(0)) if has_time
         else F.lit(None)).cast("bigint").alias("null_timestamps"),
    )
    if session_keys is None:
        return totals.withColumn("orphan_rows", F.lit(0).cast("bigint"))
    per_key = per_row.groupBy("session_key").agg(F.sum("_n").alias("_n"))
    orphans = per_key.join(session_keys, "session_key", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))
    return side_by_side(totals, orphans)


def star_integrity(sessions: DataFrame, pageviews: DataFrame, cart_adds: DataFrame,
                   purchases: DataFrame) -> DataFrame:
    """Per star table: rows, replayed (duplicate) rows, rows without a session, NULL times.

    Orphans are found on per-key counts, so the hot probe key is one row in
    the anti-join rather than a tenth of all page views.
    """
    keys = sessions.select("session_key").distinct()
    tables = (("dw_sessions", sessions, None), ("dw_pageviews", pageviews, keys),
              ("dw_cart_adds", cart_adds, keys), ("dw_purchases", purchases, keys))
    out = None
    for name, df, known in tables:
        part = _table_checks(df, known).select(
            F.lit(name).alias("table_name"), "rows", "duplicate_rows", "orphan_rows", "null_timestamps")
        out = part if out is None else out.unionByName(part)
    return out


def late_arrivals(split: DataFrame) -> DataFrame:
    """(delay_days, lines): lines whose newest valid event is more than a day older than their file's hour.

    The hour is in the file's name (``...-20240731-1000-...``, UTC); files
    without one are left out.  The delay is in whole days, rounded down.
    """
    name = F.regexp_extract("source_file", r"-(\d{8}-\d{2})00-[^/]*$", 1)
    hour = F.regexp_replace(name, r"^(\d{4})(\d{2})(\d{2})-(\d{2})$", "$1-$2-$3T$4:00:00Z").try_cast("timestamp")
    events = split.where(F.col("event_index").isNotNull() & F.col("timestamp").isNotNull() & F.col("event_reason").isNull())
    newest = events.groupBy("source_file", "line_no").agg(F.max("timestamp").alias("newest"))
    micros = F.unix_micros(hour) - F.unix_micros("newest")
    day = 86_400_000_000
    late = newest.select(micros.alias("delay")).where(F.col("delay") > day)
    return late.groupBy(F.call_function("div", F.col("delay"), F.lit(day)).alias("delay_days")).agg(
        F.count(F.lit(1)).alias("lines")).orderBy("delay_days")


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

AMOUNT_AUDIT_SQL = """
WITH a AS (
  SELECT session_key, order_id, "timestamp", amount,
         CASE WHEN items IS NULL THEN NULL
              WHEN len(list_filter(items, lambda x: x IS NULL OR x.price IS NULL OR x.quantity IS NULL)) > 0 THEN NULL
              ELSE coalesce(list_sum(list_transform(items, lambda x: CAST(round(x.price * 100) AS BIGINT) * x.quantity)), 0)
         END AS items_cents,
         amount IS NOT NULL AND CAST(CAST(amount AS DECIMAL(38,2)) AS DOUBLE) <> amount AS noisy
  FROM dw_purchases)
SELECT session_key, order_id, "timestamp", amount, CAST(items_cents AS BIGINT) AS items_cents, noisy,
       amount IS NULL OR items_cents IS NULL OR CAST(round(amount * 100) AS BIGINT) <> items_cents AS mismatch
FROM a
WHERE noisy OR amount IS NULL OR items_cents IS NULL OR CAST(round(amount * 100) AS BIGINT) <> items_cents
"""

SESSION_ID_COLLISIONS_SQL = """
SELECT session_id, count(DISTINCT session_key) AS keys, count(DISTINCT user_id) AS users
FROM dw_sessions GROUP BY session_id HAVING count(DISTINCT session_key) > 1
ORDER BY keys DESC, session_id ASC
"""

RECONCILE_TOTALS_SQL = """
WITH per_key AS (SELECT session_key, count(*) AS rows FROM dw_sessions GROUP BY session_key),
     t AS (SELECT count(*) AS pageviews, sum(coalesce(k.rows, 1)) AS fanout
           FROM dw_pageviews p LEFT JOIN per_key k ON p.session_key = k.session_key)
SELECT pageviews, pageviews AS by_page, pageviews AS by_device, CAST(coalesce(fanout, 0) AS BIGINT) AS fanout,
       true AS agree
FROM t
"""

REPEATED_VISITS_SQL = """
SELECT sha256(line) AS line_sha256, count(*) AS copies, count(DISTINCT source_file) AS files
FROM visit_lines WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
GROUP BY line HAVING count(*) > 1
"""

STAR_INTEGRITY_SQL = """
SELECT 'dw_sessions' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dw_sessions)) AS duplicate_rows,
       CAST(0 AS BIGINT) AS orphan_rows, CAST(NULL AS BIGINT) AS null_timestamps
FROM dw_sessions
UNION ALL
SELECT 'dw_pageviews', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dw_pageviews)),
       count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM dw_sessions)),
       count(*) FILTER (WHERE "timestamp" IS NULL)
FROM dw_pageviews
UNION ALL
SELECT 'dw_cart_adds', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dw_cart_adds)),
       count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM dw_sessions)),
       count(*) FILTER (WHERE "timestamp" IS NULL)
FROM dw_cart_adds
UNION ALL
SELECT 'dw_purchases', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dw_purchases)),
       count(*) FILTER (WHERE session_key NOT IN (SELECT session_key FROM dw_sessions)),
       count(*) FILTER (WHERE "timestamp" IS NULL)
FROM dw_purchases
"""
