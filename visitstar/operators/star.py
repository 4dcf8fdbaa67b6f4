"""The star schema cut out of split visits, and checks over the split.

Input is the output of ``validate.split_visits``: one row per event element
(or one row for a visit without elements) with the visit's verdict and the
element's route.  Each star table is a filter and projection of it, so one
parse feeds every output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitstar import schemas as S

VISIT_LEVEL = "visit"
EVENT_LEVEL = "event"


# Filters here read the element index produced by the explode.  Catalyst can
# then not push them below the explode into the parsing projections, where
# the visit verdict would be substituted and every line parsed a second time.


def visit_rows(split: DataFrame) -> DataFrame:
    """One row per visit text: the row of its first element, or its only row."""
    return split.where(F.coalesce(F.col("event_index"), F.lit(0)) == 0)


def session_rows(split: DataFrame) -> DataFrame:
    """One row per accepted visit (kept as a single predicate on purpose)."""
    first_of_accepted = F.when(F.col("reason").isNull(), F.coalesce(F.col("event_index"), F.lit(0)) == 0)
    return split.where(F.coalesce(first_of_accepted, F.lit(False)))


def routed_events(split: DataFrame) -> DataFrame:
    """One row per event element of an accepted visit (rejected visits have none)."""
    return split.where(F.col("event_index").isNotNull())


def sessions(split: DataFrame) -> DataFrame:
    """One row per accepted visit: surrogate key and the five attributes."""
    return session_rows(split).select(*S.SESSIONS.fieldNames())


def _events_of(split: DataFrame, route: str, schema) -> DataFrame:
    return routed_events(split).where(F.col("route") == route).select(*schema.fieldNames())


def pageview_events(split: DataFrame) -> DataFrame:
    return _events_of(split, S.PAGE_VIEW, S.PAGEVIEW_EVENTS)


def addtocart_events(split: DataFrame) -> DataFrame:
    return _events_of(split, S.ADD_TO_CART, S.ADDTOCART_EVENTS)


def purchase_events(split: DataFrame, round_amount: bool = False) -> DataFrame:
    """Purchases with items kept nested; ``round_amount`` rounds the amount to
    cents (halves away from zero), which the SQL-style tables always do."""
    rows = _events_of(split, S.PURCHASE, S.PURCHASE_EVENTS)
    return rows.withColumn("amount", F.round("amount", 2)) if round_amount else rows


STAR_BUILDERS = {
    "sessions": sessions,
    "pageview_events": pageview_events,
    "addtocart_events": addtocart_events,
    "purchase_events": purchase_events,
}


def _reject_level() -> Column:
    return (
        F.when(F.col("reason").isNotNull(), F.lit(VISIT_LEVEL))
        .when(F.col("route") == "invalid", F.lit(EVENT_LEVEL))
    )


def dead_letters(split: DataFrame, text: str = "line", visit_payload: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected visits (payload: the text unchanged) and rejected events (payload: the element as JSON).

    ``visit_payload`` stands in for the text of visit rejects that have none
    (bytes that were not UTF-8).  Both kinds come from one filter of the split.
    ``keep`` names further columns to take along.
    """
    text_payload = F.col(text) if visit_payload is None else F.coalesce(F.col(text), visit_payload)
    level = _reject_level()
    return split.where(level.isNotNull()).select(
        level.alias("level"),
        F.coalesce(F.col("reason"), F.col("event_reason")).alias("reason"),
        F.when(F.col("reason").isNotNull(), text_payload).otherwise(F.col("payload")).alias("payload"),
        *keep,
    )


def reject_summary(split: DataFrame) -> DataFrame:
    """Rejects per (level, reason); pairs without rejects are absent."""
    level = _reject_level()
    return (
        split.where(level.isNotNull())
        .groupBy(level.alias("level"), F.coalesce(F.col("reason"), F.col("event_reason")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def row_conservation(split: DataFrame) -> DataFrame:
    """Two laws: lines = sessions + visit rejects; events = routed + event rejects.

    One global aggregate over the split computes every count.
    """
    first = F.col("event_index").isNull() | (F.col("event_index") == 0)
    ok = F.col("reason").isNull()
    element = ok & F.col("event_index").isNotNull()

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    totals = split.agg(
        n(first).alias("lines"),
        n(first & ok).alias("sessions"),
        n(first & ~ok).alias("visit_rejects"),
        n(element).alias("events"),
        n(element & F.col("route").isin(*S.EVENT_TYPES)).alias("star_events"),
        n(element & (F.col("route") == "invalid")).alias("event_rejects"),
    )
    laws = F.array(
        F.struct(F.lit("lines").alias("law"), F.col("lines").alias("left"),
                 (F.col("sessions") + F.col("visit_rejects")).alias("right")),
        F.struct(F.lit("events").alias("law"), F.col("events").alias("left"),
                 (F.col("star_events") + F.col("event_rejects")).alias("right")),
    )
    return totals.select(F.inline(laws)).select(
        "law", "left", "right", (F.col("left") == F.col("right")).alias("holds"))


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---
# Built on the rules restated in ``validate``; top-level keys are read with
# json_each so that, of repeated keys, the last one counts.

def _reference_sql() -> dict[str, str]:
    from visitstar.operators.validate import BACKLOG_LINES_SQL, routed_sql, verdicts_sql

    keys = f"""
WITH v AS (SELECT source_file, line_no, line FROM ({verdicts_sql(BACKLOG_LINES_SQL)}) WHERE reason IS NULL),
kv AS (SELECT source_file, line_no, key, arg_max(value, id) AS value
       FROM v, json_each(v.line) GROUP BY source_file, line_no, key),
s AS (SELECT source_file, line_no,
             max(CASE WHEN key = 'session_id' THEN json_extract_string(value, '$') END) AS session_id,
             max(CASE WHEN key = 'user_id' THEN json_extract_string(value, '$') END) AS user_id,
             max(CASE WHEN key = 'device_type' THEN json_extract_string(value, '$') END) AS device_type,
             max(CASE WHEN key = 'geolocation' THEN json_extract_string(value, '$') END) AS geolocation,
             max(CASE WHEN key = 'user_agent' THEN json_extract_string(value, '$') END) AS user_agent
      FROM kv GROUP BY source_file, line_no)
SELECT source_file, line_no, sha256(session_id || ':' || user_id || ':' || device_type) AS session_key,
       session_id, user_id, user_agent, geolocation, device_type
FROM s
"""

    def text(path: str) -> str:
        return (f"CASE WHEN json_type(el, '$.event.details.{path}') = 'VARCHAR' "
                f"THEN json_extract_string(el, '$.event.details.{path}') END")

    def number(path: str, kinds: str, to: str) -> str:
        return (f"CASE WHEN json_type(el, '$.event.details.{path}') IN ({kinds}) "
                f"THEN CAST(json_extract(el, '$.event.details.{path}') AS {to}) END")

    def item(field: str, kinds: str, to: str) -> str:
        return (f"CASE WHEN json_type(it, '$.{field}') IN ({kinds}) "
                f"THEN CAST(json_extract{'_string' if to == 'VARCHAR' else ''}(it, '$.{field}') AS {to}) END")

    ints, nums, strs = "'BIGINT', 'UBIGINT'", "'BIGINT', 'UBIGINT', 'DOUBLE'", "'VARCHAR'"
    items = (
        "CASE WHEN json_type(el, '$.event.details.items') = 'ARRAY' THEN list_transform("
        "json_extract(el, '$.event.details.items[*]'), lambda it: {"
        f"'quantity': {item('quantity', ints, 'BIGINT')}, 'price': {item('price', nums, 'DOUBLE')}, "
        f"'category': {item('category', strs, 'VARCHAR')}, 'product_name': {item('product_name', strs, 'VARCHAR')}, "
        f"'product_id': {item('product_id', strs, 'VARCHAR')}}}) END"
    )
    events = f"""
WITH k AS ({keys}), r AS ({routed_sql(BACKLOG_LINES_SQL)})
SELECT k.session_key, r.* FROM r JOIN k USING (source_file, line_no)
"""
    return {
        "SESSIONS_SQL": f"SELECT session_key, session_id, user_id, user_agent, geolocation, device_type FROM ({keys})",
        "WITH_SESSION_KEY_SQL": f"SELECT source_file, line_no, session_key FROM ({keys})",
        "PAGEVIEW_EVENTS_SQL": (f"SELECT session_key, event_time AS \"timestamp\", {text('page_url')} AS page_url, "
                                f"{text('referrer_url')} AS referrer_url FROM ({events}) WHERE route = 'page_view'"),
        "ADDTOCART_EVENTS_SQL": (f"SELECT session_key, event_time AS \"timestamp\", {text('product_id')} AS product_id, "
                                 f"{text('product_name')} AS product_name, {text('category')} AS category, "
                                 f"{number('quantity', ints, 'BIGINT')} AS quantity, "
                                 f"{number('price', nums, 'DOUBLE')} AS price "
                                 f"FROM ({events}) WHERE route = 'add_item_to_cart'"),
        "PURCHASE_EVENTS_SQL": (f"SELECT session_key, event_time AS \"timestamp\", {text('order_id')} AS order_id, "
                                f"{text('currency')} AS currency, {number('amount', nums, 'DOUBLE')} AS amount, "
                                f"{items} AS items FROM ({events}) WHERE route = 'purchase'"),
    }


_REFERENCE = _reference_sql()
SESSIONS_SQL = _REFERENCE["SESSIONS_SQL"]
WITH_SESSION_KEY_SQL = _REFERENCE["WITH_SESSION_KEY_SQL"]
PAGEVIEW_EVENTS_SQL = _REFERENCE["PAGEVIEW_EVENTS_SQL"]
ADDTOCART_EVENTS_SQL = _REFERENCE["ADDTOCART_EVENTS_SQL"]
PURCHASE_EVENTS_SQL = _REFERENCE["PURCHASE_EVENTS_SQL"]
