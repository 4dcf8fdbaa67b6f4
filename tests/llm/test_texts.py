"""Operators on single texts, and the mix of sources: brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar.llm import byte_pairs, language, queries
from visitstar.llm.labels import held_out
from visitstar.llm.mixing import mix, mixed_documents
from visitstar.llm.repetition import repetition_rules
from visitstar.llm.templates import main_text, parse
from visitstar.llm.toxicity import toxicity
from visitstar.llm.quality import site_quality

WORD = r"[^\x20\x09-\x0D]+"
# Made up for the test: odd white space, scripts without spaces, long runs, digits, signs and contractions.
ODD = [
    None, "", " ", "\n\n  a\n", "don't  we'LL 's", "日本語のテキスト" * 60, "a" * 2000, "ab" * 700 + "é" * 90, "\x1c\x1da\x85 b\xa0c　d", "\x00 \x00",
    "🎉🎉 x🎉", "<|endoftext|> 12345 ６７８", "x​ ﻿y", "the same line\nthe same line\n \nthe same line", "ÀÉ ñ ß", "#$ %& a|b <c>", "w " * 300,
]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 4}", None, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string, size long, taken string")


def test_token_ids_equal_the_library_and_decode_exactly(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab 's\n\té日1\x1c\x85\xa0.,#") for _ in range(80)) for _ in range(300)]
    codec = queries.byte_pairs(spark)
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks.value, special_tokens={})
    rows = codec.decode(codec.encode(frame(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.tokens == encoding.encode_ordinary(text), text[:50]
        assert bytes(r.decoded) == text.encode()


def test_token_digests(spark, tmp_path):
    frame(spark, ODD).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.token_digests(spark, str(tmp_path)).collect()}
    assert rows[0].n_tokens == 0 and rows[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert all(rows[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD))


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    texts = ODD + [" ".join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    docs = frame(spark, texts)
    rows = mix(docs).collect()
    size = {i: len(re.findall(WORD, t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == size
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s))
    own = {s: sum(r["size"] for r in rows if r.source == s) for s in sources}
    weight, target, open_ = {s: k % 3 + 1 for k, s in enumerate(sources)}, {}, set(sources)
    while True:
        left = sum(own.values()) - sum(target.values())
        over = {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 3 * own[s]}
        if not over:
            break
        open_ -= over
        target |= {s: 3 * own[s] for s in over}
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    for s in sources:
        mine = [r for r in rows if r.source == s]
        assert mine[0].target == pytest.approx(target[s]) and mine[0].source_size == own[s]
        assert sum(r.taken for r in mine) == round(target[s])
        assert all(0 <= r.taken <= 3 * r["size"] for r in mine)
    assert sorted(map(str, mix(docs).collect())) == sorted(map(str, rows))
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.doc_id] += len(re.findall(WORD, r.text))
        assert texts[r.doc_id].startswith(r.text)
    assert words == Counter({r.doc_id: r.taken for r in rows if r.taken})
    assert mix(docs.limit(0)).collect() == []


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = queries.document_languages(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    odd = {r.doc_id: r for r in language.identify(frame(spark, ODD), model).collect()}
    assert len(odd) == len(ODD)
    assert [odd[i].lang_pred for i in (0, 1, 2, 9)] == ["und"] * 4 and odd[0].score == 0 and odd[4].lang_pred in model[0]
    assert {r.lang_pred for r in language.identify(frame(spark, ODD), language.train(docs.limit(0))).collect()} == {"und"}


def test_repetition_counts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 80))) for _ in range(60)]
    texts += ["\n".join(rng.choice(["x y", "y", " ", "x y "]) for _ in range(9)) for _ in range(20)]
    passage = " ".join(f"p{i}" for i in range(120))
    texts += [" ".join(f"q{i}" for i in range(2000)) + f" {passage} . {passage}"]
    rows = repetition_rules(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text[:80]
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.kept and r.base_failed)
    last = max(rows, key=lambda r: r.doc_id)
    assert last.longest_repeat == 120 and not last.base_failed and not last.kept


def test_toxicity_and_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    toxic = queries.toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in toxic) >= 0.97 * len(toxic)
    good = queries.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.kept == bool(r.quality) for r in good) >= 0.97 * len(good)
    none, odd = labels.limit(0), frame(spark, ODD)
    assert {r.score for r in toxicity(odd, none).collect()} == {0.0}
    sites = odd.select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    assert len(site_quality(sites, none).collect()) == len(ODD)
    assert site_quality(sites.limit(0), labels).collect() == []
    assert toxicity(odd.limit(0), labels).collect() == []


PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div>{0}<aside>More</aside><form>Search <input></form><footer>&copy; x</footer></body>"""


def test_page_texts(spark):
    article = "<article><h1>A &amp; B</h1><p>One<b>two</b>\n  three<br>four<p>five &eacute;<div class='comments'>Nice!</div></article>"
    bare = "<div><p>Always the same words</p></div><div><p>Own words {}</p></div>"
    pages = [(i, "https://u@Site.example:80/a", PAGE.format(bare.format(i))) for i in range(12)]
    pages += [(100, "https://site.example/b", PAGE.format(article)), (101, None, None), (102, "x", ""), (103, "http://other.example", PAGE.format(bare.format("z"))), (103, "http://other.example", PAGE.format(bare.format("z")))]
    rows = sorted((r.page_id, r.text) for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())
    assert rows[:12] == [(i, f"Own words {i}") for i in range(12)]
    assert rows[12:] == [(100, "A & B Onetwo three four five é"), (101, ""), (102, ""), (103, "Always the same words Own words z"), (103, "Always the same words Own words z")]


def page_texts(spark, bodies):
    pages = [(i, "https://site.example/", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return [r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_what_a_site_repeats_in_its_articles_is_no_text(spark):
    story = "<article><div class=x1><p>Read our other stories</p></div><p>Story number {}</p></article>"
    teasers = "<div><p>The long text of this page is not in an article element at all</p></div><article><p>Teaser</p></article>"
    texts = page_texts(spark, [*map(story.format, range(12)), teasers])
    assert texts == [*(f"Story number {i}" for i in range(12)), "The long text of this page is not in an article element at all Teaser"]
    assert page_texts(spark, ["<article><p>The same page</p></article>"] * 12) == ["The same page"] * 12


def test_headings_and_sentences_that_articles_share_stay(spark):
    story = "<h1>Title {0}</h1><article><h2>Summary</h2><p>Story {0}.</p><p>All rights reserved.</p><div><a href=/a>More</a> <a href=/b>News</a></div></article><div>Menu {0}</div>"
    assert page_texts(spark, map(story.format, range(12))) == [f"Title {i} Summary Story {i}. All rights reserved." for i in range(12)]


def test_few_labels_flag_nothing(spark):
    docs = frame(spark, [f"text {i} you fool" for i in range(40)])
    for toxic in ([0], [1], [0, 1], [0, 0, 1, 1, 1]):
        labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)], "doc_id long, toxic int")
        assert {(r.score, r.predicted) for r in toxicity(docs, labels).collect()} == {(0.0, 0)}


@pytest.mark.parametrize("html", [
    "<body class='no-sidebar'><p>Text</p></body>", "<body class=sidebar><p>Text</p></body>", "<div class=has-sidebar><p>Text</p></div>",
    "<article class='post comments-open'>Text</article>", "<article class=post id=comments>Text</article>", "<div class=sidebar><main>Text</main></div>",
    "<p>Text</p><div class='wide sidebar'>Links</div>", "<p>Text</p><div id=ad-3><p>Buy</p></div>", "<p>Text<span class=share>Share</span></p>",
])
def test_names_hide_only_what_is_not_content(html):
    assert parse(html).text() == "Text"


def test_no_language_is_left_out(spark):
    docs = spark.createDataFrame([("one", "a"), ("two", "b"), ("three", "c")], "text string, lang string")
    assert language.train(docs, languages=3)[0] == ["a", "b", "c"]
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train(docs, languages=2)
