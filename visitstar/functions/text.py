"""Byte and text decoding for stream messages and push envelopes, and hosts of URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet with '=' padding, in groups of four characters.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def decode_utf8(data: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else NULL; nothing is trimmed."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_base64_text(data: Column) -> Column:
    """Standard base64 (line breaks ignored) to UTF-8 text; NULL when invalid."""
    compact = F.regexp_replace(data, r"[\r\n]", "")
    raw = F.when(compact.rlike(_BASE64), F.try_to_binary(compact, F.lit("base64")))
    return decode_utf8(raw)


def payload_text(data: Column) -> Column:
    """Text form of raw bytes for a dead letter: the text if UTF-8, else base64."""
    return F.coalesce(decode_utf8(data), F.regexp_replace(F.base64(data), r"[\r\n]", ""))


def url_host(url: Column) -> Column:
    """Host of a URL without user and port, A-Z in lower case; NULL when there is none."""
    authority = F.regexp_extract(url, r"(?s)^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]+)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*$", "")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(host != "", F.translate(host, upper, upper.lower()))
