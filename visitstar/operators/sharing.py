"""Copies of the star tables without the identity of users, for other teams.

Session keys, user ids and order ids become pseudonyms: HMAC-SHA256 of the
value under a secret.  Whoever lacks the secret can't compute a value's
pseudonym, so guessing ids and hashing them leads nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Replaced columns and their names in the copies.
PSEUDONYMS = {"session_key": "session_pseudonym", "user_id": "user_pseudonym", "order_id": "order_pseudonym"}
LEFT_OUT = ("session_id", "user_agent", "geolocation")
BLOCK = 64


def _padded(secret: bytes) -> tuple[bytes, bytes]:
    """The secret as the inner and outer key of HMAC."""
    import hashlib

    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def _hmac(value: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat(F.col("_inner"), value.cast("binary")), 256))
    return F.sha2(F.concat(F.col("_outer"), inner), 256)


def pseudonymised(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with pseudonyms for session keys, user ids and order ids, without what else points to a user.

    NULL stays NULL; rows and all other columns stay as they are.  The secret
    travels as a table of one row: a constant in the query would show in plans
    and event logs.
    """
    if not secret:
        raise ValueError("An empty secret protects nothing")
    spark: SparkSession = df.sparkSession
    keys = spark.createDataFrame([tuple(map(bytearray, _padded(secret.encode())))], "_inner binary, _outer binary")
    kept = [c for c in df.columns if c not in LEFT_OUT]
    return df.crossJoin(F.broadcast(keys)).select(*[_hmac(F.col(c)).alias(PSEUDONYMS[c]) if c in PSEUDONYMS else F.col(c) for c in kept])
