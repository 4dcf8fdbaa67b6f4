"""Approximate nearest neighbours by cosine: a vantage-point tree in every shard.

The top of one tree, grown on a sample, deals all vectors into shards by what
lies near.  Within a task, a shard gets a tree of its own.  Every query first
searches its own shard, then those others that its tree can't rule out.

A tree splits points by their distance from a vantage point.  By the triangle
inequality, the far side of a split holds nothing nearer to a query than the
query's own distance from the split.  That bound is multiplied by ``factor``
before a side is skipped: at 1 the search is exact, and above it skips more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from visitstar.llm.tables import saved

LEAF = 256
#: Unit vectors are compared with this much room for rounding.
ROUNDING = 1e-7


@dataclass
class Node:
    """A split at ``radius`` around ``vantage``, or a leaf with its ``number`` and ``rows``."""

    rows: np.ndarray
    number: int = -1
    vantage: np.ndarray | None = None
    radius: float = 0.0
    near: Node | None = None
    far: Node | None = None


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; they are first scaled by a power of two, so that no square overflows."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, initial=0))[1][:, None])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def apart(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * points @ other))


def grow(points: np.ndarray, leaf: int) -> tuple[Node, int]:
    """A tree over unit vectors with leaves of at most ``leaf`` points (more only if all are equal), and its number of leaves."""
    draw, leaves = np.random.default_rng(11), 0

    def split(rows: np.ndarray) -> Node:
        nonlocal leaves
        if len(rows) > leaf:
            vantage = points[rows[draw.integers(len(rows))]]
            distance = apart(points[rows], vantage)
            radius = float(np.median(distance))
            inside = distance <= radius
            if inside.all():  # half of them or more are equally far: split off the nearer ones, if any
                radius = float(distance[distance < radius].max(initial=-1))
                inside = distance <= radius
            if inside.any():
                return Node(rows, vantage=vantage, radius=radius, near=split(rows[inside]), far=split(rows[~inside]))
        leaves += 1
        return Node(rows, number=leaves - 1)

    return split(np.arange(len(points))), leaves


def visits(node: Node, queries: np.ndarray, rows: np.ndarray, worst: np.ndarray, factor: float) -> Iterator[tuple[Node, np.ndarray]]:
    """Each leaf with the queries that must look into it for points nearer than ``worst``, which may shrink meanwhile.

    Where ``worst`` is zero, a query meets one leaf only: the one that would hold it.
    """
    if not len(rows):
        return
    if node.near is None:
        yield node, rows
        return
    gap = factor * (apart(queries[rows], node.vantage) - node.radius)
    yield from visits(node.near, queries, rows[gap <= worst[rows]], worst, factor)
    yield from visits(node.far, queries, rows[-gap < worst[rows]], worst, factor)


def search(queries: np.ndarray, data: np.ndarray, k: int, worst: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """For each query the rows in ``data`` of its ``k`` nearest and their cosines (-1 and -inf where there are fewer).

    ``worst`` is how far away the k-th best found elsewhere is; farther points may be left out.
    """
    q, x = unit(queries), unit(data)
    tree, _ = grow(x, LEAF)
    found, scores, worst = np.full((len(q), k), -1), np.full((len(q), k), -np.inf), worst.copy()

    def look(leaf: Node, rows: np.ndarray) -> None:
        every = np.hstack([scores[rows], q[rows] @ x[leaf.rows].T])
        ids = np.hstack([found[rows], np.broadcast_to(leaf.rows, (len(rows), len(leaf.rows)))])
        best = np.argsort(-every, axis=1, kind="stable")[:, :k]
        scores[rows], found[rows] = np.take_along_axis(every, best, 1), np.take_along_axis(ids, best, 1)
        worst[rows] = np.minimum(worst[rows], np.sqrt(np.maximum(0, 2 - 2 * np.maximum(scores[rows, -1], -1e9))) + ROUNDING)

    everyone, home = np.arange(len(q)), np.empty(len(q), int)
    for leaf, rows in visits(tree, q, everyone, np.zeros(len(q)), 1):
        home[rows] = leaf.number
        look(leaf, rows)
    for leaf, rows in visits(tree, q, everyone, worst, factor):
        if len(rows := rows[home[rows] != leaf.number]):
            look(leaf, rows)
    row, place = np.nonzero(found >= 0)
    # Once more pair by pair, so that a pair's score doesn't depend on what else is in the shard.
    scores[row, place] = np.einsum("ij,ij->i", q[row], x[found[row, place]])
    return found, scores


def in_shards(points: DataFrame, asked: DataFrame, k: int, factor: float) -> DataFrame:
    """``query, point, score``: each row of ``asked`` searches its ``shard``. Both have ``length, shard, key, v``; ``asked`` also ``worst`` and ``part``, the queries of one task."""
    parts = asked.select("length", "shard", "part").distinct()
    data = points.join(parts, ["length", "shard"]).withColumn("worst", F.lit(None).cast("double"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        asks = group.worst.notna()
        ask, rest = group[asks], group[~asks]
        if not len(ask) or not len(rest):
            return pd.DataFrame({"query": [], "point": [], "score": []})
        found, scores = search(np.stack(ask.v), np.stack(rest.v), k, ask.worst.to_numpy(), factor)
        row, place = np.nonzero(found >= 0)
        return pd.DataFrame({"query": ask.key.to_numpy()[row], "point": rest.key.to_numpy()[found[row, place]], "score": scores[row, place]})

    both = data.unionByName(asked.select(data.columns))
    return both.groupBy("length", "shard", "part").applyInPandas(run, "query long, point long, score double")


def best(hits: DataFrame, k: int, by: str, then: str) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), then)
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_by_angle(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 2.0, shard: int = 20_000, sample: int = 50_000) -> DataFrame:
    """The ``k`` rows with the largest cosine to each query, nearest first: ``query_id, rank, vec_id, score``.

    Candidates are all rows but the query's own; ties go to the smaller id. Vectors that are null, zero, hold null
    or non-finite components or have no id take no part, nor do those of another length than the query's. Repeated
    rows count once. Equal vectors are searched for once, and only their ``k + 1`` smallest ids can be in a result.
    ``sample`` bounds the vectors on which the shards' tree is grown, ``shard`` those in a task.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.where("vec_id is not null and embedding is not null").where(sound)
    rows = rows.select("vec_id", F.transform("embedding", lambda v: v.cast("double") + 0.0).alias("v"), is_query.alias("asks"))
    rows = saved(rows, "vectors")
    points = saved(rows.groupBy("v").agg(F.min("vec_id").alias("key"), F.max("asks").alias("asks")).withColumn("length", F.size("v")), "points")
    ids = best(rows.select("v", "vec_id", F.lit(0).alias("score")).distinct(), k + 1, "v", "vec_id").select("v", "vec_id")
    ids = saved(points.join(ids, "v").select("key", "vec_id"), "ids")

    lengths = points.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    length, n = lengths or (0, 0)
    some = points.where(F.col("length") == length).orderBy(F.xxhash64("key")).limit(sample).select("v").toPandas().v if n > shard else []
    tree, _ = grow(unit(np.stack(some)), max(1, int(len(some) * shard / n / 2))) if len(some) else (Node(np.empty(0, int), 0), 1)

    def dealt(rows: DataFrame, elsewhere: bool) -> DataFrame:
        """Each row with the leaf of the top tree that it lies in, or with all others that it has to look into."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch.column("length").to_numpy()
                usual, leaf = np.flatnonzero(lengths == length), np.zeros(len(lengths), int)
                pairs = [(np.flatnonzero(lengths != length), 0)] if not elsewhere else []
                if len(usual):
                    x = unit(batch.column("v").take(pa.array(usual)).flatten().to_numpy().reshape(len(usual), -1))
                    for node, own in visits(tree, x, np.arange(len(usual)), np.zeros(len(usual)), 1):
                        leaf[usual[own]] = node.number
                        if not elsewhere:
                            pairs.append((usual[own], node.number))
                    if elsewhere:
                        worst = batch.column("worst").to_numpy()[usual]
                        for node, own in visits(tree, x, np.arange(len(usual)), worst, factor):
                            pairs.append((usual[own[leaf[usual[own]] != node.number]], node.number))
                for own, number in pairs:
                    if len(own):
                        part = batch.take(pa.array(own))
                        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(own), number))], [*part.schema.names, "leaf"])

        return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("leaf", LongType())]))

    # A leaf with too many points for a task is cut into shards by hash.
    placed = saved(dealt(points.select("length", "key", "v"), False), "placed")
    cuts = F.broadcast(placed.groupBy("length", "leaf").agg(F.ceil(F.count("*") / shard).alias("cuts")))
    number = lambda cut: F.xxhash64("leaf", cut).alias("shard")
    shards = saved(placed.join(cuts, ["length", "leaf"]).select("length", "key", "v", number(F.pmod(F.xxhash64("key"), "cuts"))), "shards")

    def searched(asked: DataFrame, elsewhere: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("cut")
        asked = dealt(asked, elsewhere).join(cuts, ["length", "leaf"]).select("length", "leaf", "key", "v", "worst", every)
        parts = -(-asks // shard)
        asked = asked.select("length", "key", "v", "worst", number(F.col("cut")), F.pmod(F.xxhash64("key", F.lit(1)), F.lit(parts)).alias("part"))
        return saved(in_shards(shards, asked, k + 1, factor), "hits")

    asked = points.where("asks").select("length", "key", "v", F.lit(2.0 + ROUNDING).alias("worst"))
    asks = max(1, asked.count())
    hits = searched(asked, False)
    if tree.near is not None:
        reach = best(hits, k + 1, "query", "point").groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"))
        reach = reach.where(F.col("n") > k).select(F.col("query").alias("key"), F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("least"))).alias("reach"))
        again = asked.join(reach, "key", "left").withColumn("worst", F.coalesce(F.col("reach") + ROUNDING, "worst")).drop("reach")
        hits = hits.union(searched(again.select(asked.columns), True))

    groups = best(hits, k + 1, "query", "point").select("query", "point", "score")
    answers = saved(groups.join(ids.withColumnRenamed("key", "point"), "point").select(F.col("query").alias("key"), "vec_id", "score"), "answers")
    answers = best(answers, k + 1, "key", "vec_id").drop("rank")
    owners = saved(rows.where("asks").join(points.select("v", "key"), "v").select("key", F.col("vec_id").alias("query_id")).distinct(), "owners")
    result = best(owners.join(answers, "key").where("query_id != vec_id"), k, "query_id", "vec_id")
    return result.select("query_id", "rank", "vec_id", "score")
