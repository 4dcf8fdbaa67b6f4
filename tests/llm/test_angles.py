"""Nearest neighbours by cosine against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitstar.llm import angles
from visitstar.llm.angles import grow, nearest_by_angle, unit, visits

SCHEMA = "vec_id long, embedding array<float>, score double, rank int, key long"


def frame(spark, vectors: dict):
    return spark.createDataFrame([(i, v, 1.0, 1, 1) for i, v in vectors.items()], SCHEMA)


def brute(vectors: dict, k: int) -> dict:
    sound = {i: np.array(v, np.float64) for i, v in vectors.items()
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12)
    return {i: [(j, s) for s, j in sorted((-cosine(v, w), j) for j, w in sound.items() if j != i and len(w) == len(v))[:k]]
            for i, v in sound.items() if i % 3 == 0}


def found(df, k: int, **options) -> dict:
    got = {}
    for row in nearest_by_angle(df, F.col("vec_id") % 3 == 0, k, **options).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, round(-row.score, 12)))
        assert row.rank == len(got[row.query_id])
    return got


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(8, 6)) * 4
    made = {i: list(map(float, np.float32(centres[i % 8] + draw.normal(size=6)))) for i in range(400)}
    made |= {i: [1.0, 2.0, 3.0, 4.0, 5.0, 6.0] for i in range(400, 520)}  # one vector very often
    made |= {600: [1.0, 0.0], 603: [1.0, 1.0], 604: [0.0, 2.0], 606: [3.0]}
    made |= {700: None, 701: [], 702: [0.0] * 6, 703: [1.0, None, 1.0, 1.0, 1.0, 1.0], 705: [float("nan")] * 6, 706: [float("inf")] * 6}
    return made


@pytest.mark.parametrize("options", [{}, {"shard": 60, "sample": 200}])
def test_exact_at_factor_one(spark, vectors, options, monkeypatch):
    monkeypatch.setattr(angles, "LEAF", 16)
    want = {i: hits for i, hits in brute(vectors, 4).items() if hits}
    assert found(frame(spark, vectors), 4, factor=1, **options) == want


def test_most_are_found_at_the_usual_factor(spark, vectors):
    want = {(i, j) for i, hits in brute(vectors, 4).items() for j, _ in hits}
    got = {(i, j) for i, hits in found(frame(spark, vectors), 4, shard=60, sample=200).items() for j, _ in hits}
    assert len(got & want) >= 0.9 * len(want)


def test_bounds_rule_out_leaves_of_other_clusters():
    draw = np.random.default_rng(5)
    points = unit(np.repeat(draw.normal(size=(16, 8)), 50, 0) + draw.normal(size=(800, 8)) * 0.01)
    tree, leaves = grow(points, 50)
    reach = np.full(len(points), 0.1)
    met = sum(len(rows) for _, rows in visits(tree, points, np.arange(len(points)), reach, 1))
    assert met < len(points) * leaves / 3
    assert met >= len(points)


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = frame(spark, {0: [1.0, 0.0], 1: [1.0, 1.0], 2: [0.0, 1.0]})
    assert found(rows.union(rows), 5) == found(rows, 5) == {0: [(1, round(-math.sqrt(0.5), 12)), (2, 0.0)]}
    assert found(frame(spark, {}), 5) == {}
    assert found(frame(spark, {0: [1.0, 2.0]}), 5) == {}
