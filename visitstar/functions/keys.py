"""Surrogate session keys.

A ``session_id`` is reused across users and devices, so sessions are keyed by
a hash of ``session_id:user_id:device_type``, joined exactly as sent (no
trimming, case folding or escaping of ':').  ``concat`` keeps the key NULL
when any part is NULL, unlike ``concat_ws`` which would skip the part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _joined(session_id: Column, user_id: Column, device_type: Column) -> Column:
    return F.concat(session_id, F.lit(":"), user_id, F.lit(":"), device_type)


def session_key_sha256(session_id: Column, user_id: Column, device_type: Column) -> Column:
    """Lower-case hex SHA-256 key used by the pipeline tables."""
    return F.sha2(_joined(session_id, user_id, device_type), 256)


def session_key_sha1(session_id: Column, user_id: Column, device_type: Column) -> Column:
    """Lower-case hex SHA-1 key used by the SQL-style (ELT) tables."""
    return F.sha1(_joined(session_id, user_id, device_type))
