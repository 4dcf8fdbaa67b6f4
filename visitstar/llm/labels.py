"""Labelled rows for training: one for each document, held-out ones apart, and no more than a stated number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by id, from which nothing is learned; null ids are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_labels(labels: DataFrame, column: str, most: int = 50_000) -> DataFrame:
    """``doc_id, label`` of documents that aren't held out, broadcast when joined: at most ``most`` rows, the first by hash.

    Repeated labels of a document count once, by the highest.
    """
    known = labels.where(F.col(column).isNotNull() & ~held_out(F.col("doc_id")))
    once = known.groupBy("doc_id").agg(F.max(column).cast("double").alias("label"))
    return F.broadcast(once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def has_both_classes(rows: DataFrame, least: int = 1) -> bool:
    """Do ``rows`` have both labels, 0 and 1, at least so many times each?"""
    return rows.agg(F.least(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0))).first()[0] >= least
