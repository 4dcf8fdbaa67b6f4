"""Judging visit documents and routing their events.

A line (or message) is one visit.  ``judge_visits`` decides whether the whole
visit is accepted and, if so, extracts its attributes and its events as
VARIANT values.  ``route_event`` then classifies every event alone: a bad
event is set aside without taking its visit or sibling events with it.

Rules, first failing one wins:

visit
    ``malformed_json``  not exactly one JSON object (empty, blank, truncated,
                        array, scalar, ``null``, trailing text)
    ``missing_field``   one of the six top-level keys is absent
    ``bad_type``        session_id, user_id or device_type not a JSON string;
                        geolocation or user_agent neither string nor null;
                        events not an array
event
    ``missing_field``   no ``event`` object with event_type, timestamp and
                        details; details not an object; a detail key the
                        event type needs is absent
    ``unknown_event_type``  event_type is none of the three, compared exactly
    ``bad_type``        timestamp neither null nor ISO-8601 text; a needed
                        text field neither string nor null; price or amount
                        not a number; quantity not a whole number; items not
                        an array.  Null always passes.

Of repeated keys the last one counts, as in most JSON parsers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar import schemas as S
from visitstar.functions.jsonvalue import (
    INTEGER_KINDS,
    NUMBER_KINDS,
    as_array,
    as_double,
    as_integer,
    as_string,
    field,
    parse_json_object,
)
from visitstar.functions.keys import session_key_sha1, session_key_sha256
from visitstar.functions.timeparse import iso_timestamp

INVALID = "invalid"


def last_key_wins(spark: SparkSession) -> None:
    """Let repeated JSON keys resolve to their last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def judge_visits(
    lines: DataFrame,
    text: str = "line",
    prior_reason: Column | None = None,
    key: str = "sha256",
) -> DataFrame:
    """Add the visit verdict and attributes to a DataFrame of visit texts.

    Adds ``reason`` (NULL when accepted), the five visit attributes as text,
    ``session_key`` and ``_events`` (the events as ARRAY<VARIANT>, NULL for
    rejected visits).  ``prior_reason`` lets a caller reject rows before
    parsing, for example bytes that are not UTF-8; it wins over the rules.

    Each JSON lookup is computed once into its own column, in steps, so
    Spark evaluates it once per row rather than once per use.
    """
    last_key_wins(lines.sparkSession)
    base = lines.columns
    doc = lines.withColumn("_doc", parse_json_object(F.col(text)))
    values = doc.withColumns({f"_v_{k}": field(F.col("_doc"), f"$.{k}") for k in S.VISIT_KEYS[:5]}).withColumn(
        "_arr", F.try_variant_get("_doc", "$.events", "array<variant>"))
    typed = values.withColumns({f"_k_{k}": F.schema_of_variant(F.col(f"_v_{k}")) for k in S.VISIT_KEYS[:5]})

    def kind(k: str) -> Column:
        return F.col(f"_k_{k}")

    no_events = F.col("_arr").isNull() & field(F.col("_doc"), "$.events").isNull()
    missing = _any([*[F.col(f"_v_{k}").isNull() for k in S.VISIT_KEYS[:5]], no_events])
    bad = _any(
        [~F.coalesce(kind(k) == "STRING", F.lit(False)) for k in ("session_id", "user_id", "device_type")]
        + [~F.coalesce(kind(k).isin("STRING", "VOID"), F.lit(False)) for k in ("geolocation", "user_agent")]
        + [F.col("_arr").isNull()]
    )
    rule = (
        F.when(F.col("_doc").isNull(), F.lit(S.MALFORMED_JSON))
        .when(missing, F.lit(S.MISSING_FIELD))
        .when(bad, F.lit(S.BAD_TYPE))
    )
    reason = rule if prior_reason is None else F.coalesce(prior_reason, rule)
    judged = typed.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    attrs = {
        k: F.when(accepted & (kind(k) == "STRING"), F.try_variant_get(F.col(f"_v_{k}"), "$", "string"))
        for k in S.VISIT_KEYS[:5]
    }
    keyer = session_key_sha256 if key == "sha256" else session_key_sha1
    return (
        judged.withColumns(attrs)
        .withColumn("session_key", keyer(F.col("session_id"), F.col("user_id"), F.col("device_type")))
        .withColumn("_events", F.when(accepted, F.col("_arr")))
        .select(*base, "reason", *S.VISIT_KEYS[:5], "session_key", "_events")
    )


def _item(it: Column) -> Column:
    """One purchased item rebuilt by field name; ill-typed fields become NULL."""
    return F.struct(
        as_integer(field(it, "$.quantity")).alias("quantity"),
        as_double(field(it, "$.price")).alias("price"),
        as_string(field(it, "$.category")).alias("category"),
        as_string(field(it, "$.product_name")).alias("product_name"),
        as_string(field(it, "$.product_id")).alias("product_id"),
    )


# Every detail key any event type needs.
_DETAIL_KEYS = sorted({k for keys in S.NEEDED_KEYS.values() for k in keys})
_TEXT_KEYS = ("page_url", "referrer_url", "product_id", "product_name", "category", "order_id", "currency")

EVENT_COLUMNS = (
    "event_index", "route", "event_reason", "timestamp", "page_url", "referrer_url", "product_id",
    "product_name", "category", "price", "quantity", "order_id", "amount", "currency", "items", "payload",
)


def route_elements(elements: DataFrame, element: str = "_e", detail: Callable[[str, Column], Column] = lambda key, value: value) -> DataFrame:
    """Classify event elements (one VARIANT per row) and extract their typed columns.

    ``detail`` may change the value of a detail key before it is judged.

    Adds the columns of ``EVENT_COLUMNS`` except ``event_index``; drops the
    element.  Rows whose element is SQL NULL (a visit with no events) get
    NULL in every added column.
    """
    keep = [c for c in elements.columns if c != element]
    e = F.col(element)
    # All details are looked up at once; NULL when they are no object.
    step2 = elements.withColumns({
        "_et": field(e, "$.event.event_type"),
        "_ts": field(e, "$.event.timestamp"),
        "_det": F.try_variant_get(e, "$.event.details", f"struct<{', '.join(f'{k}: variant' for k in _DETAIL_KEYS)}>"),
    })
    step3 = step2.withColumns({f"_d_{k}": detail(k, F.col("_det")[k]) for k in _DETAIL_KEYS}).withColumns({
        "_k_et": F.schema_of_variant(F.col("_et")),
        "_k_ts": F.schema_of_variant(F.col("_ts")),
    })
    step4 = step3.withColumns({f"_k_{k}": F.schema_of_variant(F.col(f"_d_{k}")) for k in _DETAIL_KEYS}).withColumns({
        "_type": F.when(F.col("_k_et") == "STRING", F.try_variant_get(F.col("_et"), "$", "string")),
        "_ts_text": F.when(F.col("_k_ts") == "STRING", F.try_variant_get(F.col("_ts"), "$", "string")),
    }).withColumn("_time", iso_timestamp(F.col("_ts_text")))

    kind = {k: F.col(f"_k_{k}") for k in _DETAIL_KEYS}
    typ = F.col("_type")

    def absent(k: str) -> Column:
        return F.col(f"_d_{k}").isNull()

    def text_ok(k: str) -> Column:
        return F.coalesce(kind[k].isin("STRING", "VOID"), F.lit(False))

    def number_ok(k: str) -> Column:
        return F.coalesce(kind[k].isin("VOID", *NUMBER_KINDS) | kind[k].startswith("DECIMAL"), F.lit(False))

    def integer_ok(k: str) -> Column:
        return F.coalesce(kind[k].isin("VOID", *INTEGER_KINDS), F.lit(False))

    def array_ok(k: str) -> Column:
        return F.coalesce((kind[k] == "VOID") | kind[k].startswith("ARRAY"), F.lit(False))

    structural = F.col("_et").isNull() | F.col("_ts").isNull() | F.col("_det").isNull()
    needed_missing = F.coalesce(
        F.when(typ == S.PAGE_VIEW, _any([absent(k) for k in S.NEEDED_KEYS[S.PAGE_VIEW]]))
        .when(typ == S.ADD_TO_CART, _any([absent(k) for k in S.NEEDED_KEYS[S.ADD_TO_CART]]))
        .when(typ == S.PURCHASE, _any([absent(k) for k in S.NEEDED_KEYS[S.PURCHASE]])),
        F.lit(False),
    )
    ts_ok = F.coalesce(F.col("_k_ts") == "VOID", F.lit(False)) | F.col("_time").isNotNull()
    fields_ok = (
        F.when(typ == S.PAGE_VIEW, text_ok("page_url") & text_ok("referrer_url"))
        .when(typ == S.ADD_TO_CART, _all([text_ok("product_id"), text_ok("product_name"), text_ok("category"),
                                          number_ok("price"), integer_ok("quantity")]))
        .when(typ == S.PURCHASE, _all([text_ok("order_id"), text_ok("currency"), number_ok("amount"),
                                       array_ok("items")]))
    )
    reason = (
        F.when(e.isNull(), F.lit(None))
        .when(structural | needed_missing, F.lit(S.MISSING_FIELD))
        .when(~F.coalesce(typ.isin(*S.EVENT_TYPES), F.lit(False)), F.lit(S.UNKNOWN_EVENT_TYPE))
        .when(~(ts_ok & fields_ok), F.lit(S.BAD_TYPE))
    )
    texts = {k: F.when(kind[k] == "STRING", F.try_variant_get(F.col(f"_d_{k}"), "$", "string")) for k in _TEXT_KEYS}
    return step4.withColumn("event_reason", reason).select(
        *keep,
        F.when(e.isNotNull(), F.when(F.col("event_reason").isNull(), typ).otherwise(F.lit(INVALID))).alias("route"),
        "event_reason",
        F.col("_time").alias("timestamp"),
        *[texts[k].alias(k) for k in ("page_url", "referrer_url", "product_id", "product_name", "category")],
        F.when(number_ok("price") & ~F.coalesce(kind["price"] == "VOID", F.lit(False)),
               F.try_variant_get(F.col("_d_price"), "$", "double")).alias("price"),
        F.when(kind["quantity"].isin(*INTEGER_KINDS),
               F.try_variant_get(F.col("_d_quantity"), "$", "bigint")).alias("quantity"),
        texts["order_id"].alias("order_id"),
        F.when(number_ok("amount") & ~F.coalesce(kind["amount"] == "VOID", F.lit(False)),
               F.try_variant_get(F.col("_d_amount"), "$", "double")).alias("amount"),
        texts["currency"].alias("currency"),
        F.transform(as_array(F.col("_d_items")), _item).alias("items"),
        F.when(F.col("event_reason").isNotNull(), F.to_json(e)).alias("payload"),
    )


def split_visits(
    lines: DataFrame,
    text: str = "line",
    prior_reason: Column | None = None,
    key: str = "sha256",
) -> DataFrame:
    """Visits and their routed events, at the grain of one event element.

    Every input row gives one row per element of its events array, or a
    single row with NULL ``event_index`` when the visit is rejected or has no
    events.  Columns: the input columns, the visit verdict ``reason``, the
    visit attributes and ``session_key``, then ``EVENT_COLUMNS`` (the event's
    own verdict is ``event_reason``).  No VARIANT is left, so the result can
    be written once and split into every output.
    """
    elements = visit_elements(judge_visits(lines, text, prior_reason, key))
    keep = [c for c in elements.columns if c not in ("event_index", "_e")]
    return route_elements(elements).select(*keep, *EVENT_COLUMNS)


def visit_elements(judged: DataFrame) -> DataFrame:
    """Judged visits with one row per event element ``_e``, numbered by ``event_index``; both are NULL where there is none."""
    keep = [c for c in judged.columns if c != "_events"]
    exploded = judged.select(*keep, F.posexplode_outer("_events").alias("event_index", "_e"))
    return exploded.withColumn("event_index", F.col("event_index").cast("int"))


def validate_visits(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, reason) for every backlog line; NULL reason = accepted."""
    return judge_visits(lines).select("source_file", "line_no", "reason")


def with_session_key(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, session_key) for every accepted backlog line.

    Accepted rows are kept by a generator rather than a filter: a filter on
    the verdict would be pushed below the projection that computes it, and
    each line would be parsed twice.
    """
    kept = F.when(F.col("reason").isNull(), F.array(F.struct("source_file", "line_no", "session_key")))
    return judge_visits(lines).select(F.inline(kept))


def route_events(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, event_index, route, reason) for every event of accepted visits."""
    return (
        split_visits(lines)
        .where(F.col("event_index").isNotNull())
        .select("source_file", "line_no", "event_index", "route", F.col("event_reason").alias("reason"))
    )


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---
# An independent statement of the visit and event rules with DuckDB's JSON
# functions (json_type names: OBJECT, ARRAY, VARCHAR, BIGINT, UBIGINT,
# DOUBLE, BOOLEAN, NULL; SQL NULL when the path is absent).  The rules are
# written over any input of (source_file, line_no, line, prior), where
# ``prior`` is a reason set before parsing (bytes that are not UTF-8).

_VISIT_REASON = """
CASE
  WHEN NOT coalesce(json_valid(line), false) THEN 'malformed_json'
  WHEN json_type(line) <> 'OBJECT' THEN 'malformed_json'
  WHEN json_type(line, '$.session_id') IS NULL OR json_type(line, '$.user_id') IS NULL
    OR json_type(line, '$.device_type') IS NULL OR json_type(line, '$.geolocation') IS NULL
    OR json_type(line, '$.user_agent') IS NULL OR json_type(line, '$.events') IS NULL THEN 'missing_field'
  WHEN json_type(line, '$.session_id') <> 'VARCHAR' OR json_type(line, '$.user_id') <> 'VARCHAR'
    OR json_type(line, '$.device_type') <> 'VARCHAR'
    OR json_type(line, '$.geolocation') NOT IN ('VARCHAR', 'NULL')
    OR json_type(line, '$.user_agent') NOT IN ('VARCHAR', 'NULL')
    OR json_type(line, '$.events') <> 'ARRAY' THEN 'bad_type'
END
"""

BACKLOG_LINES_SQL = "SELECT source_file, line_no, line, CAST(NULL AS VARCHAR) AS prior FROM visit_lines"
MESSAGE_LINES_SQL = """
SELECT message_id AS source_file, CAST(NULL AS BIGINT) AS line_no, try(decode(data)) AS line,
       CASE WHEN try(decode(data)) IS NULL THEN 'bad_encoding' END AS prior
FROM visit_messages
"""

_ISO_SQL = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_ZONED_SQL = r"[T ].*(Z|[+-]\d{2}(:?\d{2})?)$"


def iso_time_sql(text: str) -> str:
    """DuckDB expression: ISO-8601 text as TIMESTAMPTZ (zone-less = UTC), else NULL."""
    return (f"CASE WHEN regexp_full_match({text}, '{_ISO_SQL}') THEN try_cast(CASE WHEN regexp_matches("
            f"{text}, '{_ZONED_SQL}') THEN {text} WHEN length({text}) = 10 THEN {text} || ' 00:00:00+00' ELSE {text} || '+00' END AS TIMESTAMPTZ) END")


def verdicts_sql(lines: str) -> str:
    """(source_file, line_no, line, reason) for every input row."""
    return f"SELECT source_file, line_no, line, coalesce(prior, {_VISIT_REASON}) AS reason FROM ({lines})"


def _dt(path: str) -> str:
    return f"json_type(el, '$.event.details.{path}')"


def routed_sql(lines: str) -> str:
    """(source_file, line_no, event_index, route, reason, event_time, el) per event of accepted visits."""
    return routed_elements_sql(f"""
  SELECT source_file, line_no,
         CAST(generate_subscripts(json_extract(line, '$.events[*]'), 1) - 1 AS INTEGER) AS event_index,
         unnest(json_extract(line, '$.events[*]')) AS el
  FROM (SELECT source_file, line_no, line FROM ({verdicts_sql(lines)}) WHERE reason IS NULL)""")


def routed_elements_sql(elements: str) -> str:
    """The same for a query of event elements (source_file, line_no, event_index, el)."""
    return f"""
WITH e AS ({elements}),
f AS (
  SELECT *,
    CASE WHEN json_type(el, '$.event.event_type') = 'VARCHAR'
         THEN json_extract_string(el, '$.event.event_type') END AS et,
    json_type(el, '$.event.timestamp') AS ts_type,
    {iso_time_sql("json_extract_string(el, '$.event.timestamp')")} AS event_time
  FROM e),
g AS (
  SELECT *,
    CASE
      WHEN json_type(el, '$.event.event_type') IS NULL OR ts_type IS NULL
        OR json_type(el, '$.event.details') IS DISTINCT FROM 'OBJECT' THEN 'missing_field'
      WHEN et = 'page_view' AND ({_dt('page_url')} IS NULL OR {_dt('referrer_url')} IS NULL) THEN 'missing_field'
      WHEN et = 'add_item_to_cart' AND ({_dt('product_id')} IS NULL OR {_dt('product_name')} IS NULL
        OR {_dt('category')} IS NULL OR {_dt('price')} IS NULL OR {_dt('quantity')} IS NULL) THEN 'missing_field'
      WHEN et = 'purchase' AND ({_dt('order_id')} IS NULL OR {_dt('amount')} IS NULL
        OR {_dt('currency')} IS NULL OR {_dt('items')} IS NULL) THEN 'missing_field'
      WHEN et IS NULL OR et NOT IN ('page_view', 'add_item_to_cart', 'purchase') THEN 'unknown_event_type'
      WHEN NOT (ts_type = 'NULL' OR (ts_type = 'VARCHAR' AND event_time IS NOT NULL)) THEN 'bad_type'
      WHEN et = 'page_view' AND NOT ({_dt('page_url')} IN ('VARCHAR', 'NULL')
        AND {_dt('referrer_url')} IN ('VARCHAR', 'NULL')) THEN 'bad_type'
      WHEN et = 'add_item_to_cart' AND NOT ({_dt('product_id')} IN ('VARCHAR', 'NULL')
        AND {_dt('product_name')} IN ('VARCHAR', 'NULL') AND {_dt('category')} IN ('VARCHAR', 'NULL')
        AND {_dt('price')} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        AND {_dt('quantity')} IN ('BIGINT', 'UBIGINT', 'NULL')) THEN 'bad_type'
      WHEN et = 'purchase' AND NOT ({_dt('order_id')} IN ('VARCHAR', 'NULL')
        AND {_dt('currency')} IN ('VARCHAR', 'NULL')
        AND {_dt('amount')} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        AND {_dt('items')} IN ('ARRAY', 'NULL')) THEN 'bad_type'
    END AS reason
  FROM f)
SELECT source_file, line_no, event_index,
       CASE WHEN reason IS NULL THEN et ELSE 'invalid' END AS route, reason, event_time, el
FROM g
"""


def reject_summary_sql(lines: str) -> str:
    """Rejects per (level, reason) for an input of visit lines."""
    return f"""
SELECT level, reason, count(*) AS rejects FROM (
  SELECT 'visit' AS level, reason FROM ({verdicts_sql(lines)})
  UNION ALL
  SELECT 'event', reason FROM ({routed_sql(lines)}) WHERE route = 'invalid')
WHERE reason IS NOT NULL
GROUP BY level, reason
"""


def split_counts_sql(lines: str, with_lake: bool) -> str:
    """Rows per output of splitting the input: (output, rows)."""
    lake = (f"SELECT 'lake' AS output, count(*) AS rows FROM ({lines}) "
            "WHERE coalesce(json_valid(line), false) AND json_type(line) = 'OBJECT' UNION ALL ") if with_lake else ""
    return f"""
WITH verdicts AS ({verdicts_sql(lines)}), routed AS ({routed_sql(lines)})
{lake}SELECT 'sessions' AS output, count(*) AS rows FROM verdicts WHERE reason IS NULL
UNION ALL SELECT 'pageview_events', count(*) FROM routed WHERE route = 'page_view'
UNION ALL SELECT 'addtocart_events', count(*) FROM routed WHERE route = 'add_item_to_cart'
UNION ALL SELECT 'purchase_events', count(*) FROM routed WHERE route = 'purchase'
UNION ALL SELECT 'dead_letters', (SELECT count(*) FROM verdicts WHERE reason IS NOT NULL)
                               + (SELECT count(*) FROM routed WHERE route = 'invalid')
"""


VALIDATE_VISITS_SQL = f"SELECT source_file, line_no, reason FROM ({verdicts_sql(BACKLOG_LINES_SQL)})"

ROUTE_EVENTS_SQL = (f"SELECT source_file, line_no, event_index, route, reason "
                    f"FROM ({routed_sql(BACKLOG_LINES_SQL)})")

REJECT_SUMMARY_SQL = reject_summary_sql(BACKLOG_LINES_SQL)

ROW_CONSERVATION_SQL = f"""
WITH verdicts AS ({verdicts_sql(BACKLOG_LINES_SQL)}),
     routed AS ({routed_sql(BACKLOG_LINES_SQL)}),
     lines AS (SELECT count(*) AS n, count(*) FILTER (WHERE reason IS NULL) AS ok,
                      count(*) FILTER (WHERE reason IS NOT NULL) AS bad FROM verdicts),
     events AS (SELECT count(*) AS n, count(*) FILTER (WHERE route <> 'invalid') AS star,
                       count(*) FILTER (WHERE route = 'invalid') AS bad FROM routed)
SELECT 'lines' AS law, n AS "left", ok + bad AS "right", n = ok + bad AS holds FROM lines
UNION ALL
SELECT 'events', n, star + bad, n = star + bad FROM events
"""
