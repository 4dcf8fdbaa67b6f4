"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitstar.llm.text import text_slices

#: Hash buckets for n-grams of one to three letters. The model has this many rows.
BUCKETS = 1 << 16
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """By code point: is it a letter?"""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that end at each letter, and each text's first (and the total).

    Case is folded. Anything but a letter counts as one sign for a gap, so that n-grams tell how words begin.
    """
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer("".join(f"  {t}" for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(0))
    ends = np.flatnonzero(letter)
    one, two, three = codes[ends], codes[ends - 1], codes[ends - 2]
    hashed = []
    for k, value in enumerate((one, one * np.uint32(31) + two, (one * np.uint32(31) + two) * np.uint32(31) + three)):
        value = (value + np.uint32(k + 1)) * np.uint32(0x9E3779B1)
        value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA77)
        hashed.append(value >> np.uint32(32 - int(math.log2(BUCKETS))))
    starts = np.cumsum([0, *(len(t) + 2 for t in lowered)])
    return np.stack(hashed, 1), np.searchsorted(ends, starts)


def train(docs: DataFrame, languages: int = 1000) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities (bucket by language) from all rows of ``docs`` that have ``lang`` and ``text``.

    Every task counts n-grams by language and Spark adds the counts up. The model's size is bounded by the
    number of buckets times that of languages. All are learned; more than ``languages`` are an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, size=1 << 20):
            found, first = grams(batch.column("text").to_pylist())
            langs = np.array(batch.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(langs)), np.diff(first))
            for lang in set(langs):
                own = np.bincount(found[(langs == lang)[owner]].ravel(), minlength=BUCKETS)
                counts[lang] = counts.get(lang, 0) + own
        for lang, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.record_batch([pa.array([lang] * len(some), pa.string()), pa.array(some, pa.int64()), pa.array(own[some], pa.int64())], ["lang", "bucket", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    names = sorted(r.lang for r in known.select("lang").distinct().limit(languages + 1).collect())
    if len(names) > languages:
        raise ValueError(f"The column lang has more than {languages} languages, too many for one model: merge some or raise the limit")
    sums = known.mapInArrow(run, "lang string, bucket long, n long")
    rows = sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((BUCKETS, len(names)))
    at = np.searchsorted(np.array(names), rows["lang"].to_numpy()) if names else []
    counts[rows["bucket"].to_numpy(), at] = rows["n"].to_numpy()
    return names, np.log((counts + 0.5) / (counts + 0.5).sum(0)).astype(np.float32)


def predictor(spark: SparkSession, model: tuple[list[str], np.ndarray]):
    """A function for text columns: ``lang_pred`` and ``score``, from the whole text alone.

    The score is the posterior of the language for a text as long as a short sentence (30 letters) with the same
    mean evidence: neighbouring n-grams overlap, so the full posterior would always be near 1. Texts that are null
    or have no letter get ``und`` and 0, and so do all if nothing was learned.
    """
    names, table = model
    table = spark.sparkContext.broadcast(table)

    def judge(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        found, first = grams(texts)
        letters = np.diff(first)
        best, score = np.zeros(len(letters), int), np.zeros(len(letters))
        some = np.flatnonzero(letters)
        if len(some) and names:
            evidence = sum(table.value[found[:, k]] for k in range(found.shape[1]))
            mean = np.add.reduceat(evidence, first[some], dtype=np.float64) / letters[some, None]
            odds = np.exp((mean - mean.max(1, keepdims=True)) * np.minimum(letters[some], 30)[:, None])
            best[some], score[some] = mean.argmax(1), 1 / odds.sum(1)
        return [names[b] if n and names else UNKNOWN for b, n in zip(best, letters)], score

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [judge(b.column("text").to_pylist()) for b in text_slices(iter([pa.record_batch([texts], ["text"])]), size=1 << 20)]
        langs, scores = [lang for own, _ in parts for lang in own], np.concatenate([own for _, own in parts] or [np.empty(0)])
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    # Spark runs deterministic functions again for each filter and column that uses their result.
    return predict.asNondeterministic()


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``."""
    predict = predictor(docs.sparkSession, model)
    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
