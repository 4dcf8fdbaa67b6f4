"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.config import new_work_dir


def packed(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with only the columns ``used`` and all others in one, ``others``, and a function that undoes this.

    So no column of the caller's can have the name of one that a step adds in between.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    whole = lambda df: df.select(*[F.col(c) if c in used else F.col(f"others.`{c}`") for c in docs.columns])
    return docs.select(*used, F.struct(*others, F.lit(None).cast("int").alias("nothing else")).alias("others")), whole


def rejoined(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Rows joined with what was found by grouping them by ``key``, a whole number; rows without a group go.

    Spark splits a key that has many rows only where both sides are shuffled for the join itself. Groups lie by
    their key already, so the join goes by its hash instead, which is another number for every number.
    """
    hashed = F.xxhash64(F.col(key).cast("long"))
    found = groups.withColumn("joined by", hashed).drop(key)
    return rows.withColumn("joined by", hashed).join(found, "joined by").drop("joined by")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and read it back: later steps neither repeat its work nor depend on one executor's copy."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
