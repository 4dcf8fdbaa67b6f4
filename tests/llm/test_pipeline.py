"""Every stage of the corpus pipeline on odd rows: nulls, repeats, an empty table, and columns named like those of its own steps."""

from __future__ import annotations

import pytest

import corpus_pipeline

HELPERS = ["found", "kept", "id", "size", "taken", "copy", "share", "others", "row", "gone", "spans", "key", "tokens", "node", "n", "path", "_kept"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in HELPERS)

# Made-up prose: passages of different words, in two made-up languages.
PASSAGES = [" ".join(f"{a}{b}{c}" for a in "bdfg" for b in vowels for c in "lmnr") for vowels in ("aeio", "uyaé")]
TEXTS = [
    (1, f"{PASSAGES[0]} one", "xx", "web"), (2, f"{PASSAGES[0]} one", "xx", "web"), (3, PASSAGES[1], "yy", None), (4, f"Quite another start. {PASSAGES[1]} end", "yy", "books"),
    (5, None, None, "web"), (6, "", "xx", None), (7, "12 34", None, "web"), (7, "12 34", None, "web"), (None, "bal bam ban", "xx", "web"), (8, "bal " * 3000, "xx", "books"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 1, *HELPERS) for row in TEXTS], SCHEMA)


def kept(spark, stage: str, docs) -> list:
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    if stage != "tokens":
        assert out.columns == docs.columns
        rows = out.collect()
        assert all(row[5:] == tuple(HELPERS) for row in map(tuple, rows))
        return sorted(((row.doc_id, row.text, row.lang, row.source) for row in rows), key=str)
    return sorted(((row.doc_id, row.text) for row in out.collect()), key=str)


def test_languages(spark, docs):
    want = [row for row in TEXTS if row[0] not in (5, 6, 7)]
    assert kept(spark, "known_language", docs) == sorted(want, key=str)


def test_near_duplicates(spark, docs):
    want = {row for row in TEXTS if row[0] not in (2, 4)}
    got = kept(spark, "one_of_each_group", docs)
    assert len(got) == len(set(got)) and want <= set(got) <= want | {TEXTS[3]}


def test_shared_passages(spark, docs):
    got = {row[0]: row[1] for row in kept(spark, "first_of_each_passage", docs)}
    assert got[1] == TEXTS[0][1] and 2 not in got
    assert got[3] == PASSAGES[1] and got[4] == "Quite another start. end"
    assert got[5] is None and got[8].strip()


def test_mix(spark, docs):
    got = kept(spark, "weighted_mix", docs)
    given = {row[0]: row[1] for row in TEXTS}
    assert got and all(given[row[0]].startswith(row[1]) for row in got)


def test_tokens(spark, docs):
    assert kept(spark, "tokens", docs) == sorted(((row[0], row[1] or "") for row in TEXTS), key=str)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, docs, stage):
    assert kept(spark, stage, docs.limit(0)) == []
