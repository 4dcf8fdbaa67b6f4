"""Schemas of the visit documents, the lake and the star tables.

Fields are always addressed by name: an inferred schema holds the same fields
in another order, and a struct cast would pair them by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Reasons a visit or an event is set aside.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
UNKNOWN_EVENT_TYPE = "unknown_event_type"
BAD_ENCODING = "bad_encoding"
BAD_ENVELOPE = "bad_envelope"

# Event types and the detail keys each one needs (null values are allowed).
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_item_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (PAGE_VIEW, ADD_TO_CART, PURCHASE)
NEEDED_KEYS = {
    PAGE_VIEW: ("page_url", "referrer_url"),
    ADD_TO_CART: ("product_id", "product_name", "category", "price", "quantity"),
    PURCHASE: ("order_id", "amount", "currency", "items"),
}

# Top-level keys of a visit.
VISIT_KEYS = ("session_id", "user_id", "device_type", "geolocation", "user_agent", "events")


def _s(name: str) -> StructField:
    return StructField(name, StringType(), True)


def _d(name: str) -> StructField:
    return StructField(name, DoubleType(), True)


def _l(name: str) -> StructField:
    return StructField(name, LongType(), True)


def _t(name: str) -> StructField:
    return StructField(name, TimestampType(), True)


# An item inside a visit document (and the lake).
VISIT_ITEM = StructType([_s("product_id"), _s("product_name"), _s("category"), _d("price"), _l("quantity")])
# An item as the purchase star table stores it.
PURCHASE_ITEM = StructType([_l("quantity"), _d("price"), _s("category"), _s("product_name"), _s("product_id")])

DETAILS = StructType(
    [
        _s("page_url"),
        _s("referrer_url"),
        _s("product_id"),
        _s("product_name"),
        _s("category"),
        _d("price"),
        _l("quantity"),
        _s("order_id"),
        _d("amount"),
        _s("currency"),
        StructField("items", ArrayType(VISIT_ITEM, True), True),
    ]
)

EVENT = StructType([_s("event_type"), _t("timestamp"), StructField("details", DETAILS, True)])

# One visit with the fixed nested schema: the lake table.
VISIT = StructType(
    [
        _s("session_id"),
        _s("user_id"),
        _s("device_type"),
        _s("geolocation"),
        _s("user_agent"),
        StructField("events", ArrayType(StructType([StructField("event", EVENT, True)]), True), True),
    ]
)

SESSIONS = StructType(
    [_s("session_key"), _s("session_id"), _s("user_id"), _s("user_agent"), _s("geolocation"), _s("device_type")]
)
PAGEVIEW_EVENTS = StructType([_s("session_key"), _t("timestamp"), _s("page_url"), _s("referrer_url")])
ADDTOCART_EVENTS = StructType(
    [
        _s("session_key"),
        _t("timestamp"),
        _s("product_id"),
        _s("product_name"),
        _s("category"),
        _l("quantity"),
        _d("price"),
    ]
)
PURCHASE_EVENTS = StructType(
    [
        _s("session_key"),
        _t("timestamp"),
        _s("order_id"),
        _s("currency"),
        _d("amount"),
        StructField("items", ArrayType(PURCHASE_ITEM, True), True),
    ]
)
REALTIME_EVENTS = StructType([_s("event_type"), _l("count"), _t("timestamp")])
DEAD_LETTERS = StructType([_s("level"), _s("reason"), _s("payload")])

# Inputs.
VISIT_LINES = StructType([_s("source_file"), _l("line_no"), _s("line")])
VISIT_MESSAGES = StructType([_s("message_id"), _t("publish_time"), StructField("data", BinaryType(), True)])
PUSH_REQUESTS = StructType([_s("request_id"), _t("received_at"), _s("body")])

# Star tables by name, for readers that need an explicit schema.
STAR_TABLES = {
    "sessions": SESSIONS,
    "pageview_events": PAGEVIEW_EVENTS,
    "addtocart_events": ADDTOCART_EVENTS,
    "purchase_events": PURCHASE_EVENTS,
}
