"""Toxicity scores: boosted trees over a few dense features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.labels import has_both_classes, held_out, training_labels
from visitstar.llm.tables import saved
from visitstar.llm.text import text_slices

WORDS = re.compile(r"\w+")
#: A letter, then a sign or digit that stands for a letter, then a letter: "id1ot", "st*pid".
OBFUSCATED = re.compile(r"[^\W\d_][0134570@$*]+[^\W\d_]")
#: Words by which a reader is addressed, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Documents of either class that must be labelled.
LABELS = 5
FEATURES = ["density", "hits", "kinds", "cluster", "addressed", "capitals", "marks", "obfuscated"]
#: Lengths of the beginnings by which words are learned, besides the whole word, so that its endings count as one.
STEMS = range(4, 9)


def stems(text: str) -> set[str]:
    words = {w for w in WORDS.findall(text.lower()) if len(w) >= STEMS[0]}
    return words.union(*({w[:n] for w in words} for n in STEMS))


def learn_lexicon(docs: DataFrame, labels: DataFrame, size: int = 2000, least: float = 0.01, ratio: float = 10.0) -> tuple[str, ...]:
    """The stems that are at least ``ratio`` times as frequent among toxic documents as among others: at most ``size``.

    A stem counts once for each document, and must be in a share ``least`` of the toxic ones, and in 5. Stems that
    begin with another one are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label > 0].update(stems(text or ""))
        rows = [(s, counts[1][s], counts[0][s]) for s in counts[0].keys() | counts[1].keys()]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.int64(), pa.int64()))], ["stem", "toxic", "other"])

    classes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    found = docs.join(labels, "doc_id").select("text", "label").mapInArrow(run, "stem string, toxic long, other long")
    found = found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= max(5, least * classes.get(1.0, 0)))
    odds = (F.col("toxic") / max(classes.get(1.0, 0), 1)) / ((F.col("other") + 0.5) / max(classes.get(0.0, 0), 1))
    best = found.withColumn("odds", odds).where(F.col("odds") >= ratio).orderBy(F.desc("odds"), "stem").limit(size).collect()
    known = {r.stem for r in best}
    return tuple(sorted(s for s in known if not any(s[:n] in known for n in range(STEMS[0], len(s)))))


def features(text: str, lexicon: tuple[str, ...], starts: set[str]) -> list[float]:
    """Values of ``FEATURES``; all are 0 for an empty text. ``starts``: the first letters of the lexicon's stems."""
    words = WORDS.findall(text.lower())
    at = [i for i, w in enumerate(words) if w[:4] in starts and w.startswith(lexicon)]
    n, letters = max(len(words), 1), max(len(text), 1)
    addressed = 0.0
    if at:
        you = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        if len(you):
            addressed = 1 / (1 + float(np.abs(np.array(at)[:, None] - you[np.clip(np.searchsorted(you, at)[:, None] + [-1, 0], 0, len(you) - 1)]).min()))
    places = np.array(at)
    cluster = int((np.searchsorted(places, places + 100) - np.arange(len(at))).max()) if at else 0
    capitals = sum(map(str.isupper, text)) / letters
    marks = (text.count("!") + text.count("?")) / letters
    return [len(at) / n, len(at), len({words[i][:4] for i in at}), cluster, addressed, capitals, marks, len(OBFUSCATED.findall(text)) / n]


def describe(docs: DataFrame, lexicon: tuple[str, ...]) -> DataFrame:
    """``doc_id`` and the features of each whole text."""
    starts = {s[:4] for s in lexicon}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = np.array([features(t or "", lexicon, starts) for t in batch.column("text").to_pylist()], np.float64)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, values.T)], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def toxicity(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document; empty and null texts are scored as texts without words.

    The trees, the lexicon and the calibration learn from at most ``most`` labelled documents that aren't held
    out; a quarter of these calibrates, or all where the quarter has labels of one class only. With fewer than
    LABELS of either class nothing can be learned, and every score is 0.
    """
    known = training_labels(labels, "toxic", most)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"))
    if not has_both_classes(docs.select("doc_id").join(known, "doc_id"), LABELS):
        return rows.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    described = saved(describe(docs, learn_lexicon(docs, known)), "toxicity")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)
    sample = vectors.join(known, "doc_id").withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    apart = sample.where("calibrates")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(sample.where("not calibrates"))
    raw = lambda df: trees.transform(df).withColumn("margin", vector_to_array("probability")[1])
    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(raw(apart if has_both_classes(apart) else sample))
    # The trees' own order within a step of the calibration stays visible.
    score = F.least(F.greatest(0.98 * F.col("calibrated") + 0.02 * F.col("margin"), F.lit(0.0)), F.lit(1.0))
    scored = isotonic.transform(raw(vectors)).withColumn("score", score)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
