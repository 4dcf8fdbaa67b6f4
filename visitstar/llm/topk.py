"""Exact top-k search by inner product with two cover trees.

Queries and candidates are dealt into blocks; every block of queries meets
every block of candidates in a task of its own.  There both sides are indexed
by a tree whose nodes cover their points within a radius.  Pairs of nodes are
visited best first, and a pair is dropped when no point of the one can beat
the worst k-th score that the queries of the other have so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64


class Node:
    """Points ``rows`` within ``radius`` of ``centre``; large nodes have children."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.centre = rows, points[rows[0]]
        apart = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius, self.children = float(apart.max()), []
        if len(rows) > LEAF and self.radius > 0:
            # Points farther than half the radius from every centre chosen so far become centres.
            nearest, closest = np.zeros(len(rows), int), apart.copy()
            for k in range(1, 16):
                far = int(closest.argmax())
                if closest[far] <= self.radius / 2:
                    break
                own = np.linalg.norm(points[rows] - points[rows[far]], axis=1)
                nearest[own < closest] = k
                closest = np.minimum(closest, own)
            parts = [rows[nearest == k] for k in range(nearest.max() + 1)]
            self.children = [Node(points, part) for part in parts if len(part)]
        elif len(rows) > LEAF:  # equal points
            self.children = [Node(points, part) for part in np.array_split(rows, -(-len(rows) // LEAF))]


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (by row): the ids and integer scores of its ``k`` best candidates, ties to smaller ids, never itself."""
    q, x = queries.astype(np.float64), data.astype(np.float64)
    exact = np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1] < 2**53
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in q]
    worst = np.full(len(q), -np.inf)

    def bound(a: Node, b: Node) -> float:
        own, other = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        most = a.centre @ b.centre + own * b.radius + other * a.radius + a.radius * b.radius
        return most + 1e-9 * (own + a.radius) * (other + b.radius)  # rounding

    def visit(a: Node, b: Node) -> None:
        if bound(a, b) < worst[a.rows].min():
            return
        if not a.children and not b.children:
            scores = q[a.rows] @ x[b.rows].T if exact else queries[a.rows] @ data[b.rows].T
            for row, own in zip(a.rows, scores):
                some = np.flatnonzero((own >= worst[row]) & (data_ids[b.rows] != query_ids[row]))
                if len(some):
                    ids = np.append(best[row][0], data_ids[b.rows[some]])
                    found = np.append(best[row][1], own[some].astype(np.int64))
                    order = np.lexsort((ids, -found))[:k]
                    best[row] = ids[order], found[order]
                    if len(order) == k:
                        worst[row] = found[order[-1]]
            return
        pairs = [(c, d) for c in a.children or [a] for d in b.children or [b]]
        for c, d in sorted(pairs, key=lambda pair: -bound(*pair)):
            visit(c, d)

    if len(q) and len(x):
        visit(Node(q, np.arange(len(q))), Node(x, np.arange(len(x))))
    return ((row, *found) for row, found in enumerate(best))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block: int = 20_000) -> DataFrame:
    """The ``k`` highest integer inner products of each query: ``query_id, rank, vec_id, score``.

    Components are quantised to ``floor(scale * x)``. Candidates are all other rows; ties go to the smaller id.
    Vectors that are null, have null or non-finite components, or no id take no part, nor do those of another
    length than the query's. A repeated row is a candidate as often as it occurs. ``block`` bounds the vectors
    of either side in a task.
    """
    number = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where("vec_id is not null and embedding is not null").where(sound)
    rows = rows.select("vec_id", number.alias("v"), is_query.alias("is_query"), F.size("embedding").alias("length"))
    n, queries = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0))).first()
    across, down = -(-n // block) or 1, -(-queries // block) or 1
    spread, every = F.xxhash64("vec_id"), lambda n: F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    data = rows.select("*", F.lit(False).alias("asks"), F.pmod(spread, F.lit(across)).alias("x"), F.explode(every(down)).alias("y"))
    asked = rows.where("is_query").dropDuplicates(["vec_id", "v"])
    asked = asked.select("*", F.lit(True).alias("asks"), F.explode(every(across)).alias("x"), F.pmod(spread, F.lit(down)).alias("y"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        ask, rest = part[part.asks], part[~part.asks]
        found = []
        if len(ask) and len(rest):
            ids = ask.vec_id.to_numpy()
            for row, others, scores in search(np.stack(ask.v), ids, np.stack(rest.v), rest.vec_id.to_numpy(), k):
                found.append(pd.DataFrame({"query_id": ids[row], "vec_id": others, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = data.unionByName(asked).groupBy("length", "x", "y").applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
