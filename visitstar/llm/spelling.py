"""Grouping the spelling variants of words by a walk through a trie, level by level.

All words form a trie, stored as a table of nodes with their edges.  The
frontier of the search is a table too: each row is a word that has reached a
node with none or one of its letters changed.  Every round joins the frontier
with the nodes and moves it one letter on, until it is empty.  Whoever reaches
the end of another word after one edit is its neighbour.

Few words share a long beginning, but all share the root.  So a change in the
second half of a word is looked for in the trie, and one in the first half in a
trie of the reversed words: either way, half of the word is walked unchanged,
and the search sets out from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.tables import saved
from visitstar.llm.text import BASE

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Longer words take another way, as a walk has a round for each letter.
LONG = 64


def runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of Latin letters in the texts, with A-Z in lower case. Null texts have none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def trie(words: DataFrame, least: int) -> DataFrame:
    """``node, edges, ends`` for all nodes at least ``least`` letters deep: edges have a ``letter`` and the node it leads to, ``ends`` is the word that ends here.

    ``words`` has ``back`` and ``w``, the letters in the order of the walk. A node has an edge for a letter at most.
    """
    each = words.select("back", "w", F.explode(F.sequence(F.lit(least), F.length("w"))).alias("depth"))
    reached = lambda depth: F.xxhash64("back", F.left("w", depth))
    letter = F.substring(F.col("w"), F.col("depth") + 1, F.lit(1))
    edge = F.when(F.col("depth") < F.length("w"), F.struct(letter.alias("letter"), reached(F.col("depth") + 1).alias("to")))
    each = each.select(reached(F.col("depth")).alias("node"), edge.alias("edge"), F.when(F.col("depth") == F.length("w"), F.col("w")).alias("ends"))
    return each.groupBy("node").agg(F.collect_set("edge").alias("edges"), F.max("ends").alias("ends"))


def walked(words: DataFrame) -> DataFrame:
    """Pairs (``a, b``) of words of up to LONG letters that are one edit apart, each at least once in some order."""
    short = words.where(F.length("word") <= LONG).select("word")
    both = short.select(F.lit(False).alias("back"), F.col("word").alias("w")).union(short.select(F.lit(True), F.reverse("word")))
    least = words.agg(F.coalesce(F.min(F.length("word")), F.lit(0))).first()[0] // 2
    nodes = saved(trie(both, least), "trie")
    half = F.when(F.col("back"), F.ceil(F.length("w") / 2)).otherwise(F.floor(F.length("w") / 2)).cast("int")
    frontier = both.select("back", "w", half.alias("at"), F.xxhash64("back", F.left("w", half)).alias("node"), F.lit(False).alias("edited"))
    # The next letter unchanged; replaced by a later one, as the other word finds the rest; or left out.
    steps = F.expr("""
        if(at = length(w), array(), concat(
            transform(filter(edges, e -> e.letter = substring(w, at + 1, 1) or not edited and e.letter > substring(w, at + 1, 1)),
                      e -> struct(at + 1 as at, e.to as node, edited or e.letter != substring(w, at + 1, 1) as edited)),
            if(edited, array(), array(struct(at + 1 as at, node as node, true as edited)))))""")
    found = []
    while True:
        frontier = saved(frontier, "frontier")
        if frontier.isEmpty():
            break
        met = frontier.join(nodes, "node")
        word = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
        found.append(saved(met.where("edited and at = length(w) and ends is not null").select(word("w").alias("a"), word("ends").alias("b")), "found"))
        frontier = met.select("back", "w", F.inline(steps))
    pairs = words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    for part in found:
        pairs = pairs.union(part)
    return pairs


def long_pairs(words: DataFrame) -> DataFrame:
    """The pairs (``a, b``) with a word of over LONG letters: they agree once a letter is left out of one or of both."""
    inverse = np.uint64(pow(BASE, -1, 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
                codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
                terms = codes * np.cumprod(np.full(len(codes), BASE, np.uint64))
                ends = np.cumsum(terms)
                left = [(np.array([-1]), ends[-1:])]
                if len(word) > LONG:
                    left.append((np.arange(len(codes)), ends - terms + (ends[-1] - ends) * inverse))
                for at, rest in left:
                    yield pa.record_batch([pa.array(np.full(len(at), name)), pa.array(at), pa.array(rest.view(np.int64))], ["id", "at", "rest"])

    some = saved(words.where(F.length("word") >= LONG).select(F.xxhash64("word").alias("id"), "word"), "long")
    rests = saved(some.mapInArrow(run, "id long, at long, rest long"), "rests")
    a, b = rests.alias("a"), rests.alias("b")
    ids = a.join(b, F.expr("a.rest = b.rest and a.at >= 0 and (a.at = b.at and a.id < b.id or b.at = -1)")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    named = ids.join(some.select(F.col("id").alias("a"), F.col("word").alias("one")), "a").join(some.select(F.col("id").alias("b"), F.col("word").alias("other")), "b")
    return named.where(F.levenshtein("one", "other", 1) == 1).select(F.col("one").alias("a"), F.col("other").alias("b"))


def spelling_variants(words: DataFrame, letters: int = 6, uses: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct ``word`` of at least ``letters`` letters and ``uses`` rows, ``n``.

    Words are near if they differ by one letter that is added, left out or another. A word's ``form`` is its near word
    with the most uses (of equal ones the first by code points), if it has at least ``ratio`` times the word's own.
    ``root`` is where the forms lead in the end, the word itself where it has none. Null words don't count.
    """
    counts = words.where("word is not null").groupBy("word").agg(F.count("*").alias("n"))
    counts = saved(counts.where((F.length("word") >= letters) & (F.col("n") >= uses)), "words")
    pairs = walked(counts)
    if not counts.where(F.length("word") > LONG).isEmpty():
        pairs = pairs.union(long_pairs(counts))
    near = pairs.union(pairs.select("b", "a")).distinct()
    near = near.join(counts.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("most"))
    both = counts.join(best, F.col("word") == F.col("a"), "left")
    known = -F.col("most.less") >= ratio * F.col("n")
    forms = saved(both.select("word", F.when(known, F.col("most.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                              F.when(known, -F.col("most.less")).alias("form_n")), "forms")
    # Each round doubles the way; a form has more uses than its word, so that no way leads back.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = saved(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
