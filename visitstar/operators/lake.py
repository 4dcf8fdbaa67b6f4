"""The nested lake: loading it, flattening it and the SQL-style star tables.

The lake keeps visits as they arrive, with events nested.  Flattening selects
leaf arrays (``events.event.event_type`` is an array of every element's type)
and zips them, so the Parquet scan reads only the leaves used instead of the
whole event struct.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from visitstar import schemas as S
from visitstar.functions.jsonvalue import parse_json_object
from visitstar.functions.keys import session_key_sha1
from visitstar.functions.timeparse import iso_timestamp
from visitstar.operators.validate import last_key_wins


# The visit schema with event timestamps read as text, parsed afterwards so
# that zone-less times are UTC whatever the session zone.
_EVENT_TEXT_TIME = StructType(
    [S.EVENT["event_type"], StructField("timestamp", StringType(), True), S.EVENT["details"]]
)
_VISIT_TEXT_TIME = StructType(
    [f for f in S.VISIT.fields if f.name != "events"]
    + [StructField("events", ArrayType(StructType([StructField("event", _EVENT_TEXT_TIME, True)]), True), True)]
)


def load_lake_typed(lines: DataFrame, text: str = "line") -> DataFrame:
    """Visits with the fixed nested schema, unvalidated.

    Lines that are not one JSON object are skipped.  A value that does not
    fit its field becomes NULL and the rest of the visit survives.  Event
    times are ISO-8601 text read as UTC when zone-less.

    A generator leaves out the other lines: a filter would parse each line once
    for every use of the parsed value.
    """
    last_key_wins(lines.sparkSession)
    judged = lines.select(F.col(text).alias("_text"), parse_json_object(F.col(text)).isNotNull().alias("_object"))
    visit = F.when(F.col("_object"), F.array(F.from_json("_text", _VISIT_TEXT_TIME)))
    parsed = judged.select(F.explode(visit).alias("v")).select("v.*")

    def fix(e: Column) -> Column:
        ev = e["event"]
        return F.when(e.isNull(), F.lit(None)).otherwise(
            F.struct(
                F.when(ev.isNull(), F.lit(None)).otherwise(
                    F.struct(
                        ev["event_type"].alias("event_type"),
                        iso_timestamp(ev["timestamp"]).alias("timestamp"),
                        ev["details"].alias("details"),
                    )
                ).alias("event")
            )
        )

    return parsed.withColumn("events", F.transform("events", fix)).select(*S.VISIT.fieldNames())


# Names in backquotes, and the types that tables cannot hold.
_SCHEMA_PARTS = re.compile(r"`(?:[^`]|``)*`|\bOBJECT<>|\bOBJECT<|\bVOID\b(?!:)")
_STORED_TYPES = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "STRING"}


def _distinct_keys(kind: DataType) -> DataType:
    """The type with objects whose keys differ only in case kept as VARIANT, as columns cannot tell these apart."""
    if isinstance(kind, ArrayType):
        return ArrayType(_distinct_keys(kind.elementType))
    if isinstance(kind, StructType):
        if len({f.name.lower() for f in kind}) < len(kind):
            return VariantType()
        return StructType([StructField(f.name, _distinct_keys(f.dataType)) for f in kind])
    return kind


def load_lake_inferred(lines: DataFrame, text: str = "line") -> DataFrame:
    """Visits with a schema inferred from the data itself.

    The schema is the merge of every document's shape, computed as one
    distributed aggregate (``schema_of_variant_agg``).  Fields that are null
    everywhere are text; fields whose type varies, and objects that are empty
    everywhere, are VARIANT.  Of top-level keys that differ only in case, later
    ones get a number at the end of their name.  Event times are timestamps
    (zone-less text is UTC) if they are text everywhere.  Lines that are not
    one JSON object are skipped.
    """
    last_key_wins(lines.sparkSession)
    docs = lines.select(parse_json_object(F.col(text)).alias("v")).where(F.col("v").isNotNull())
    schema = docs.agg(F.schema_of_variant_agg("v")).first()[0]
    if not schema or not schema.startswith("OBJECT") or schema == "OBJECT<>":
        return docs.select(F.col("v").alias("document"))
    fields = DataType.fromDDL(_SCHEMA_PARTS.sub(lambda m: _STORED_TYPES.get(m[0], m[0]), schema))
    columns, taken = [], set()
    for f in fields:
        name, n = f.name, 1
        while name.lower() in taken:
            n += 1
            name = f"{f.name}_{n}"
        taken.add(name.lower())
        key = f.name.replace("\\", "\\\\").replace("'", "\\'")
        columns.append(F.try_variant_get("v", f"$['{key}']", _distinct_keys(f.dataType).simpleString()).alias(name))
    lake = docs.select(*columns)
    events = dict(lake.dtypes).get("events", "")
    if re.match(r"array<struct<event:struct<.*\btimestamp:string", events):
        lake = lake.withColumn("events", F.transform("events", lambda e: e.withField("event.timestamp", iso_timestamp(e["event"]["timestamp"]))))
    return lake


def _leaves(prefix: str, names: list[str]) -> list[Column]:
    return [F.col(f"{prefix}.{n}") for n in names]


def flatten_events(lake: DataFrame, visit_cols: list[str], event_fields: dict[str, str]) -> DataFrame:
    """One row per element of ``events`` (NULL elements included), with its index.

    ``event_fields`` maps output names to paths inside an element, e.g.
    ``{"event_type": "event.event_type", "page_url": "event.details.page_url"}``.
    Visits with NULL or empty events give no rows.
    """
    arrays = [F.col(f"events.{path}").alias(name) for name, path in event_fields.items()]
    zipped = F.arrays_zip(*arrays)
    return lake.select(*visit_cols, F.posexplode(zipped).alias("event_index", "_e")).select(
        *visit_cols,
        F.col("event_index").cast("int").alias("event_index"),
        *[F.col(f"_e.{name}").alias(name) for name in event_fields],
    )


def unnest_events(lake: DataFrame) -> DataFrame:
    """Flatten the lake: one row per event element with the visit's identity."""
    return flatten_events(
        lake,
        ["session_id", "user_id", "device_type"],
        {
            "event_type": "event.event_type",
            "timestamp": "event.timestamp",
            "page_url": "event.details.page_url",
            "product_name": "event.details.product_name",
            "order_id": "event.details.order_id",
        },
    )


def cart_preview(lake: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` cart-addition events straight from the lake: session, product, items.

    A plain limit lets Spark stop scanning once ``n`` rows are found.
    """
    flat = flatten_events(
        lake,
        ["session_id"],
        {"event_type": "event.event_type", "product": "event.details.product_name",
         "items": "event.details.items"},
    )
    return flat.where(F.col("event_type") == S.ADD_TO_CART).select("session_id", "product", "items").limit(n)


def visits_by_page_lake(lake: DataFrame) -> DataFrame:
    """Page views per URL computed on the nested lake, most viewed first."""
    flat = flatten_events(lake, [], {"event_type": "event.event_type", "url": "event.details.page_url"})
    return (
        flat.where(F.col("event_type") == S.PAGE_VIEW)
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(F.desc("visits"), F.asc_nulls_last("url"))
    )


# --- SQL-style (ELT) star tables: SHA-1 key, ids copied, amounts rounded ---

ELT_CLUSTER = ["session_id"]


def elt_sessions(lake: DataFrame) -> DataFrame:
    """One row per lake visit keyed by SHA-1; nothing validated or deduplicated."""
    return lake.select(
        session_key_sha1(F.col("session_id"), F.col("user_id"), F.col("device_type")).alias("session_key"),
        "session_id", "user_id", "device_type", "geolocation", "user_agent",
    )


def _elt_events(lake: DataFrame, event_type: str, details: dict[str, str]) -> DataFrame:
    fields = {"event_type": "event.event_type", "timestamp": "event.timestamp"}
    fields.update({k: f"event.details.{v}" for k, v in details.items()})
    flat = flatten_events(lake, ["session_id", "user_id", "device_type"], fields)
    return flat.where(F.col("event_type") == event_type).withColumn(
        "session_key", session_key_sha1(F.col("session_id"), F.col("user_id"), F.col("device_type"))
    )


def elt_pageview_events(lake: DataFrame) -> DataFrame:
    return _elt_events(lake, S.PAGE_VIEW, {"page_url": "page_url", "referrer_url": "referrer_url"}).select(
        "session_key", "session_id", "user_id", "timestamp", "page_url", "referrer_url"
    )


def elt_addtocart_events(lake: DataFrame) -> DataFrame:
    names = ["product_id", "product_name", "category", "price", "quantity"]
    return _elt_events(lake, S.ADD_TO_CART, {n: n for n in names}).select(
        "session_key", "session_id", "user_id", "timestamp", *names
    )


def elt_purchase_events(lake: DataFrame) -> DataFrame:
    """Purchases with ``amount`` rounded to cents, halves away from zero."""
    names = ["order_id", "amount", "currency", "items"]
    return _elt_events(lake, S.PURCHASE, {n: n for n in names}).select(
        "session_key", "session_id", "user_id", "timestamp", "order_id",
        F.round(F.col("amount"), 2).alias("amount"), "currency", "items",
    )


ELT_BUILDERS = {
    "pageview_events": elt_pageview_events,
    "addtocart_events": elt_addtocart_events,
    "purchase_events": elt_purchase_events,
}


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

_ELEMENTS = "lake_visits, range(1, coalesce(len(events), 0) + 1) AS t(i)"

UNNEST_EVENTS_SQL = f"""
SELECT session_id, user_id, device_type, CAST(i - 1 AS INTEGER) AS event_index,
       events[i].event.event_type AS event_type, events[i].event."timestamp" AS "timestamp",
       events[i].event.details.page_url AS page_url, events[i].event.details.product_name AS product_name,
       events[i].event.details.order_id AS order_id
FROM {_ELEMENTS}
"""

VISITS_BY_PAGE_LAKE_SQL = f"""
SELECT events[i].event.details.page_url AS url, count(*) AS visits
FROM {_ELEMENTS} WHERE events[i].event.event_type = 'page_view'
GROUP BY 1 ORDER BY visits DESC, url ASC NULLS LAST
"""

_SHA1_KEY = ("CASE WHEN session_id IS NULL OR user_id IS NULL OR device_type IS NULL THEN NULL "
             "ELSE sha1(session_id || ':' || user_id || ':' || device_type) END")

ELT_SESSIONS_SQL = f"""
SELECT {_SHA1_KEY} AS session_key, session_id, user_id, device_type, geolocation, user_agent
FROM lake_visits
"""

ELT_PAGEVIEW_EVENTS_SQL = f"""
SELECT {_SHA1_KEY} AS session_key, session_id, user_id, events[i].event."timestamp" AS "timestamp",
       events[i].event.details.page_url AS page_url, events[i].event.details.referrer_url AS referrer_url
FROM {_ELEMENTS} WHERE events[i].event.event_type = 'page_view'
"""

ELT_ADDTOCART_EVENTS_SQL = f"""
SELECT {_SHA1_KEY} AS session_key, session_id, user_id, events[i].event."timestamp" AS "timestamp",
       events[i].event.details.product_id AS product_id, events[i].event.details.product_name AS product_name,
       events[i].event.details.category AS category, events[i].event.details.price AS price,
       events[i].event.details.quantity AS quantity
FROM {_ELEMENTS} WHERE events[i].event.event_type = 'add_item_to_cart'
"""

ELT_PURCHASE_EVENTS_SQL = f"""
SELECT {_SHA1_KEY} AS session_key, session_id, user_id, events[i].event."timestamp" AS "timestamp",
       events[i].event.details.order_id AS order_id, round(events[i].event.details.amount, 2) AS amount,
       events[i].event.details.currency AS currency, events[i].event.details.items AS items
FROM {_ELEMENTS} WHERE events[i].event.event_type = 'purchase'
"""
