"""Turning stream rows into visit texts.

Messages carry the visit as bytes; push deliveries wrap it, base64-encoded,
in a JSON envelope.  Both become (value, reason): the text, or NULL with the
reason it could not be had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar import schemas as S
from visitstar.functions.jsonvalue import as_string, field, is_string, parse_json_object
from visitstar.functions.text import decode_base64_text, decode_utf8
from visitstar.functions.timeparse import iso_timestamp
from visitstar.operators.validate import last_key_wins


def decode_visit_messages(messages: DataFrame) -> DataFrame:
    """(message_id, publish_time, value, reason): UTF-8 text or ``bad_encoding``."""
    value = decode_utf8(F.col("data"))
    return messages.select(
        "message_id", "publish_time", value.alias("value"),
        F.when(value.isNull(), F.lit(S.BAD_ENCODING)).alias("reason"),
    )


def unwrap_push_envelopes(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, message_id, publish_time, value, reason) for each push request.

    ``bad_envelope`` when the body is not a JSON object or ``message.data`` is
    absent or not a string; ``bad_encoding`` when the data is not standard
    base64 (line breaks ignored) or does not decode to UTF-8.  ``keep``
    names input columns to carry along.
    """
    last_key_wins(requests.sparkSession)
    body = parse_json_object(F.col("body"))
    msg = field(body, "$.message")
    data = field(msg, "$.data")
    text = decode_base64_text(as_string(data))
    reason = (
        F.when(body.isNull() | ~is_string(data), F.lit(S.BAD_ENVELOPE))
        .when(text.isNull(), F.lit(S.BAD_ENCODING))
    )
    return requests.select(
        "request_id",
        *keep,
        as_string(field(msg, "$.messageId")).alias("message_id"),
        iso_timestamp(as_string(field(msg, "$.publishTime"))).alias("publish_time"),
        F.when(reason.isNull(), text).alias("value"),
        reason.alias("reason"),
    )


def page_view_elements(df: DataFrame, text: str = "value") -> DataFrame:
    """One row per events element whose event.event_type is exactly ``page_view``.

    No validation: any row whose text is one JSON object with an events
    array takes part, and elements without the ``event`` wrapper are
    skipped.  Adds ``event_time``, the element's own ISO-8601 timestamp
    (NULL when missing or not ISO text).
    """
    last_key_wins(df.sparkSession)
    doc = parse_json_object(F.col(text))
    events = F.try_variant_get(doc, "$.events", "array<variant>")
    kept = df.select("*", F.explode(events).alias("_e"))
    ev = field(F.col("_e"), "$.event")
    is_view = F.coalesce(as_string(field(ev, "$.event_type")) == S.PAGE_VIEW, F.lit(False))
    return kept.where(is_view).select(
        *[c for c in df.columns],
        iso_timestamp(as_string(field(ev, "$.timestamp"))).alias("event_time"),
    )


# --- Reference SQL (DuckDB dialect, tables registered as views by name) ---

DECODE_VISIT_MESSAGES_SQL = """
SELECT message_id, publish_time, try(decode(data)) AS value,
       CASE WHEN try(decode(data)) IS NULL THEN 'bad_encoding' END AS reason
FROM visit_messages
"""

_BASE64_SQL = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

_UNWRAPPED = f"""
WITH b AS (SELECT request_id, body,
                  CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
           FROM push_requests),
d AS (SELECT request_id, body, is_obj,
             CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.message.data') = 'VARCHAR'
                  THEN regexp_replace(json_extract_string(body, '$.message.data'), '[\\r\\n]', '', 'g') END END AS data64
      FROM b),
t AS (SELECT *, CASE WHEN regexp_full_match(data64, '{_BASE64_SQL}') THEN try(decode(from_base64(data64))) END AS text
      FROM d)
SELECT request_id, body, is_obj, text,
       CASE WHEN data64 IS NULL THEN 'bad_envelope' WHEN text IS NULL THEN 'bad_encoding' END AS reason
FROM t
"""


def _unwrap_sql() -> str:
    from visitstar.operators.validate import iso_time_sql

    return f"""
SELECT request_id,
       CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.message.messageId') = 'VARCHAR'
            THEN json_extract_string(body, '$.message.messageId') END END AS message_id,
       CASE WHEN is_obj THEN CASE WHEN json_type(body, '$.message.publishTime') = 'VARCHAR'
            THEN {iso_time_sql("json_extract_string(body, '$.message.publishTime')")} END END AS publish_time,
       CASE WHEN reason IS NULL THEN text END AS value, reason
FROM ({_UNWRAPPED})
"""


UNWRAP_PUSH_ENVELOPES_SQL = _unwrap_sql()

PUSH_LINES_SQL = f"""
SELECT request_id AS source_file, CAST(NULL AS BIGINT) AS line_no,
       CASE WHEN reason IS NULL THEN text END AS line, reason AS prior
FROM ({_UNWRAPPED})
"""
