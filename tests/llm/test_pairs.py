"""Near duplicates, shared passages, components and top-k search against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitstar.llm import near_duplicates as N
from visitstar.llm import passages
from visitstar.llm.components import components
from visitstar.llm.passages import shared_passages, without_shared_passages
from visitstar.llm.topk import nearest

DOCS = "doc_id long, text string, source string, lang string, n long, path string"


def prose(rng: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    return [rng.choice("xyz") + w if rng.random() < share else w for w in words]


def smallest_reachable(ids, linked) -> dict:
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "É a b c d e", "é a b c d e", "x" * 50_000, "a " * 5000, "a " * 4000]
    for _ in range(12):
        base = prose(rng, rng.randint(30, 200))
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.005, 0.02, 0.04]))) for _ in range(rng.randint(1, 12))]
    texts += [" ".join(prose(rng, 60)) for _ in range(40)]
    return dict(enumerate(rng.sample(texts, len(texts)), 5))


def frame(spark, texts: dict, more=()):
    return spark.createDataFrame([(i, t, "s", None, 1, "p") for i, t in [*texts.items(), *more]], DOCS)


@pytest.mark.parametrize("limits", [(N.TASK, N.BLOCK), (8, 500)])
def test_near_duplicates_equal_all_pairs(spark, copies, monkeypatch, limits):
    """Also with limits so low that nodes branch over tasks and clusters are cut into blocks."""
    for name, value in zip(("TASK", "BLOCK"), limits):
        monkeypatch.setattr(N, name, value)
    sets = {i: shingles(t) for i, t in copies.items()}
    want = smallest_reachable(list(copies), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = N.near_duplicates(frame(spark, copies, [(None, "one two"), (5, copies[5])]), percent=85).collect()
    assert len(rows) == len(copies) + 2
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id} == {(i, len(sets[i]), want[i], want[i] == i) for i in copies}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]


@pytest.mark.parametrize("task", [N.TASK, 500])
def test_thousands_of_different_copies_are_one_group(spark, monkeypatch, task):
    monkeypatch.setattr(N, "TASK", task)
    rng = random.Random(6)
    base, texts = prose(rng, 200), {}
    for i in range(4000):
        words = list(base)
        for at in (rng.randint(0, 99), rng.randint(100, 199)):
            words[at] = f"{i}x{at}"
        texts[i] = " ".join(words)
    assert {r.component_id for r in N.near_duplicates(frame(spark, texts)).select("component_id").distinct().collect()} == {0}


def test_texts_of_one_template_are_compared_in_bounded_parts(spark, monkeypatch):
    """They seem similar by their sketches, but only the last two are."""
    rng = random.Random(7)
    base = prose(rng, 150)
    texts = {i: " ".join(base + prose(rng, 35)) for i in range(300)}
    texts[300] = texts[299] + " more"
    sizes, compare = [], N.compare

    def measured(rows, percent, width):
        sizes.append(rows.groupBy("part").agg(F.sum("n_shingles").alias("n")).agg(F.max("n")).first()[0] or 0)
        return compare(rows, percent, width)

    monkeypatch.setattr(N, "BLOCK", 5000)
    monkeypatch.setattr(N, "compare", measured)
    rows = N.near_duplicates(frame(spark, texts), percent=80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: min(i, 299) for i in texts}
    assert len(sizes) == 2 and max(sizes) < 4 * 5000


def test_near_duplicates_of_nothing(spark):
    assert N.near_duplicates(frame(spark, {})).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}


def test_shared_passages_are_found_whole(spark):
    rng = random.Random(4)
    passage, short = prose(rng, 70), prose(rng, 45)
    texts = {i: prose(rng, rng.randint(0, 150)) for i in range(60)}
    for i in range(0, 40, 2):
        at = rng.randint(0, len(texts[i]))
        texts[i][at:at] = passage
    for i in range(1, 40, 2):
        texts[i][3:3] = short
    texts[50] = list(texts[41] if len(texts[41]) >= 50 else texts[0])
    docs = frame(spark, {i: " ".join(t) for i, t in texts.items()}, [(70, None), (71, ""), (None, " ".join(passage)), (72, "a " * 3000)])
    found = {}
    for r in shared_passages(docs).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.stop))
        assert r.first_doc_id < r.doc_id
    # Brute force: a word goes if it is in a 50-word window that a smaller id has as well.
    first = {}
    for i, t in texts.items():
        for k in range(len(t) - 49):
            first.setdefault(tuple(t[k : k + 50]), i)
    for i, t in texts.items():
        want = {k + j for k in range(len(t) - 49) if first[tuple(t[k : k + 50])] < i for j in range(50)}
        assert {w for a, b in found.get(i, []) for w in range(a, b)} == want, i
    left = {r.doc_id: r.text for r in without_shared_passages(docs).collect()}
    assert sum(" ".join(passage) in (t or "") for i, t in left.items() if i is not None) == 1
    assert left[1] == " ".join(texts[1]) and left[70] is None and left[71] == "" and None in left
    assert without_shared_passages(docs).columns == docs.columns


@pytest.mark.parametrize("large", [passages.LARGE, 20])
def test_passages_that_begin_with_a_common_sentence(spark, monkeypatch, large):
    """Many documents share 45 words, but only two of them also the next 8."""
    monkeypatch.setattr(passages, "LARGE", large)
    rng = random.Random(8)
    texts, want = {}, set()
    for i in range(0, 800, 40):
        sentence, more = prose(rng, 45), prose(rng, 8)
        for k in range(i, i + 40):
            texts[k] = " ".join(prose(rng, 20) + sentence + (more if k in (i + 5, i + 30) else []) + prose(rng, 20))
        want.add((i + 30, 20, 73, i + 5))
    assert {tuple(r) for r in shared_passages(frame(spark, texts)).select("doc_id", "start", "stop", "first_doc_id").collect()} == want


@pytest.mark.parametrize("block", [20_000, 90])
def test_nearest_equals_brute_force(spark, block):
    rng = np.random.default_rng(1)
    vectors = [(int(i), [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(400, 6)), 1))]
    vectors[10] = (10, vectors[11][1])
    odd = [(900, None), (1000, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1100, [float("nan")] * 6), (1200, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(df, F.col("vec_id") % 100 == 0, block=block).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = np.floor(1024 * np.array([v for _, v in vectors])).astype(int)
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert got.pop(q) == {k + 1: (i, scores[i]) for k, i in enumerate(best)}
    assert not got
    assert nearest(df.limit(0), F.col("vec_id") % 100 == 0).collect() == []
