"""Document quality by hierarchical empirical Bayes.

A classifier judges each text.  How good a site and a section of it are, is
estimated from the judgements of all their documents: small ones are drawn
towards the site or towards all documents.  A document's own evidence is then
combined with the estimate for its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitstar.llm.labels import has_both_classes, held_out, training_labels
from visitstar.llm.tables import saved
from visitstar.llm.text import Words, text_slices

FEATURES = ["symbols", "capitals", "marks", "digits", "same_as_last", "distinct", "word_length", "size"]


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, site, section`` and features of each whole text; empty texts have 0 everywhere."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch.column("text"), fold_case=True)
            n, size = np.diff(words.first), np.diff(words.offsets)
            total = lambda flags, first: np.diff(np.append(0, np.cumsum(flags))[first])
            share = lambda chars: total(np.isin(words.data, np.frombuffer(chars, np.uint8)), words.offsets) / np.maximum(size, 1)
            owner = np.repeat(np.arange(len(n)), n)
            again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))[: len(owner)]
            different = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])])
            values = [
                share(b"#*$%&|<>{}[]~^=\\\\_"), share(bytes(range(65, 91))), share(b"!?"), share(b"0123456789"), total(again, words.first) / np.maximum(n, 1),
                different / np.maximum(n, 1) ** 0.8, total(words.inside, words.offsets) / np.maximum(n, 1) / 10, np.log1p(n) / 10,
            ]
            yield pa.record_batch([batch.column("doc_id"), batch.column("site"), batch.column("section"), *map(pa.array, values)], ["doc_id", "site", "section", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "site", "section", "text").mapInArrow(run, f"doc_id {kind}, site string, section string, " + ", ".join(f"{f} double" for f in FEATURES))


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def strength(groups: DataFrame, mean: Column) -> float:
    """How many documents a group's prior weighs: the smaller the groups' spread beyond chance, the more (1 to 1000)."""
    n, p = F.col("n"), F.col("good") / F.col("n")
    own, chance, size = groups.agg(F.sum(n * (p - mean) ** 2), F.sum(mean * (1 - mean)), F.sum(n)).first()
    if not size:
        return 1.0
    between = max((own - chance) / size, 1e-9)
    return float(min(max(chance / max(groups.count(), 1) / between, 1.0), 1000.0))


def site_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5, most: int = 50_000) -> DataFrame:
    """``doc_id, held_out, evidence, site_rate, section_rate, score, kept`` for each document.

    ``docs`` has ``doc_id, text, site, section``; null sites and sections are groups of their own. ``evidence``
    is the text's probability of good quality by the classifier, which learns from at most ``most`` labelled
    documents that aren't held out; if these don't show both classes, it is 0.5. ``score`` adds what is known of
    the section; documents below ``least`` aren't kept.
    """
    known = training_labels(labels, "quality", most)
    described = saved(describe(docs), "quality")
    if has_both_classes(described.select("doc_id").join(known, "doc_id")):
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors.join(known, "doc_id"))
        judged = model.transform(vectors).withColumn("evidence", vector_to_array("probability")[1])
    else:
        judged = described.withColumn("evidence", F.lit(0.5))
    evidence = F.least(F.greatest("evidence", F.lit(1e-4)), F.lit(1 - 1e-4))
    judged = saved(judged.select("doc_id", "site", "section", evidence.alias("evidence")), "judged")

    sections = judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = good / n if n else 0.5
    weight = strength(sites, F.lit(mean))
    sites = sites.select("site", ((F.col("good") + weight * mean) / (F.col("n") + weight)).alias("site_rate"))
    sections = sections.alias("a").join(sites.alias("b"), F.expr("a.site <=> b.site")).select("a.*", "site_rate")
    weight = strength(sections, F.col("site_rate"))
    sections = sections.select("site", "section", "site_rate", ((F.col("good") + weight * F.col("site_rate")) / (F.col("n") + weight)).alias("section_rate"))
    known = judged.alias("a").join(sections.alias("b"), F.expr("a.site <=> b.site and a.section <=> b.section"))
    score = 1 / (1 + F.exp(-(logit(F.col("evidence")) + logit(F.col("section_rate")) - logit(F.lit(mean)))))
    return known.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "evidence", "site_rate", "section_rate", score.alias("score"), (score >= least).alias("kept"))
