"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random

import pytest

from visitstar.llm import spelling
from visitstar.llm.spelling import runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(uses: dict, letters: int, least: int, ratio: int) -> dict:
    words = {w: n for w, n in uses.items() if w is not None and len(w) >= letters and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    top = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in top.items() if words[v] >= ratio * words[w]}
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), words.get(form.get(w)))
    return out


@pytest.fixture(scope="module")
def uses():
    rng = random.Random(8)
    made = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([1, 2, 3, 10, 40, 200]) for _ in range(500)}
    made |= {"a" * k: k for k in range(3, 12)}
    long = "".join(rng.choice("xyz") for _ in range(90))
    made |= {long: 30, long[:40] + "q" + long[41:]: 4, long[1:]: 5, long[:-1]: 2, long[:2] + long[3:] + "z": 3, long[:63]: 20, long[:64]: 3, long[:65]: 2}
    made |= {"z" * 5000: 9, "z" * 4999: 2, None: 7, "": 3}
    return made


@pytest.mark.parametrize("limit", [spelling.LONG, 5])
def test_variants_equal_all_pairs(spark, uses, limit, monkeypatch):
    monkeypatch.setattr(spelling, "LONG", limit)
    rows = spark.createDataFrame([(w, "x", 1) for w, n in uses.items() for _ in range(n)], "word string, root string, n long")
    got = {row[0]: tuple(row)[1:] for row in spelling_variants(rows, 3, 2, 4).collect()}
    assert got == brute(uses, 3, 2, 4)


def test_no_words_give_no_rows(spark):
    rows = spark.createDataFrame([(None,)], "word string")
    assert spelling_variants(rows).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Dès ÉTÉ, don't x9y"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, runs(docs).collect())) == sorted((1, w) for w in ["dès", "ÉtÉ", "don", "t", "x", "y"])
