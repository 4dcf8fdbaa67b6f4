"""Connected components of a link table, by stars that are drawn towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``, integers): the component is the smallest id reachable.

    Each round ties every id's larger neighbours, then its smaller ones, to the smallest id it knows. This
    flattens chains fast, and a group of any size takes a row for each member in every step.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(now)
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = saved(larger.distinct(), "links")
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(smaller.union(smallest).distinct(), "links")
        if (after := mark(now)) == before:
            break
        before = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
