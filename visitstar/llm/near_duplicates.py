"""Near-duplicate documents by a chosen-path similarity join.

A document is its set of word shingles, sketched by minwise tokens.  In each
of several trees, documents branch by selected tokens of their sketches until
a node fits a task, where all are compared by their sketches.  What seems
similar in any tree is then compared in full, with the exact sets.

Only connections matter, not all pairs: documents with equal sets count once,
and two documents that are connected already aren't compared again.  So a
group of thousands of copies takes work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.components import components
from visitstar.llm.tables import rejoined, saved
from visitstar.llm.text import Words, group_bounds, scramble, text_slices, whole_groups

#: Minwise tokens of a sketch.
TOKENS = 64
#: Up to LEAF documents are compared pair by pair, up to TASK by an index of their tokens; larger nodes branch.
LEAF, TASK = 32, 20_000
#: Documents of a large node that agree with one of its samples in this share of their tokens go no further.
NEAR = 0.75
#: Shingles that are compared in full in one task; a larger cluster is cut into blocks.
BLOCK = 1 << 20
SEEDS = np.random.default_rng(5).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, with A-Z in lower case."""
    values, first = Words(column, fold_case=True).windows(width, whole_if_shorter=True)
    return [np.unique(values[a:b]) for a, b in zip(first, first[1:])]


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles``, a fingerprint of the set (``set_a, set_b``) and its minwise ``tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            some, every = np.flatnonzero(sizes), np.concatenate(sets)
            prints, tokens = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), TOKENS), np.uint32)
            if len(some):
                starts = (np.cumsum(sizes) - sizes)[some]
                for k in range(2):
                    prints[k, some] = np.add.reduceat(scramble(every ^ SEEDS[k]), starts)
                for k, seed in enumerate(SEEDS):
                    tokens[some, k] = np.minimum.reduceat((every * seed >> np.uint64(32)).astype(np.uint32), starts)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), *map(pa.array, prints.view(np.int64)), pa.array([t.tobytes() for t in tokens], pa.binary())],
                                  ["doc_id", "n_shingles", "set_a", "set_b", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, tokens binary")


def occupied(entries: DataFrame) -> DataFrame:
    """Entries with company in their node, and the number in it, ``n``."""
    return rejoined(entries, entries.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "path")


def agreement(a: str, b: str) -> str:
    """SQL for the share of tokens that two sketches have in common."""
    same = f"substring({a}, 4 * i + 1, 4) = substring({b}, 4 * i + 1, 4)"
    return f"size(filter(sequence(0, {TOKENS - 1}), i -> {same})) / {TOKENS}"


def similar_sketches(sets: DataFrame, least: float, trees: int) -> DataFrame:
    """Links (``a, b``) that connect all documents whose sketches agree in a share ``least`` of their tokens and that meet in a tree.

    A node that is too large for a task is held against some of its documents first. What agrees with one of them in
    a share NEAR goes no further: whatever is similar to it agrees with that one in ``least + NEAR - 1``, and is
    linked to it. The others branch by two tokens each time, so that a similar pair seldom parts, however deep.
    """
    token = lambda k: F.expr(f"substring(tokens, 4 * ((tree * 8 + {k} * (2 * tree + 1)) % {TOKENS}) + 1, 4)")
    roots = sets.select("node", "tokens", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    entries = occupied(roots.select("node", "tree", F.xxhash64("tree", token(0)).alias("path")))
    nodes = saved(entries.join(sets.select("node", "tokens"), "node"), "nodes")
    small, links = [nodes.where(F.col("n") <= TASK)], []
    for depth in range(1, TOKENS, 2):
        large = nodes.where(F.col("n") > TASK)
        if large.isEmpty():
            break
        if depth == TOKENS - 1:  # about half of the tokens are equal
            links.append(large.join(large.groupBy("path").agg(F.min("node").alias("b")), "path").select(F.col("node").alias("a"), "b"))
            break
        some = [F.min(F.struct(F.xxhash64("node", F.lit(k)).alias("draw"), F.col("node").alias("b"), F.col("tokens").alias("other"))) for k in range(4)]
        held = large.join(large.groupBy("path").agg(F.array(*some).alias("some")), "path")
        held = saved(held.withColumn("some", F.expr(f"transform(some, x -> struct(x.b as b, {agreement('tokens', 'x.other')} as agreed))")), "held")
        links.append(held.select(F.col("node").alias("a"), F.explode("some").alias("x")).where(F.col("x.agreed") >= least + NEAR - 1).select("a", "x.b"))
        further = held.where(~F.exists("some", lambda x: x["agreed"] >= NEAR)).drop("n", "some")
        branches = F.explode(F.array(*[F.xxhash64("path", F.lit(k), token(k)) for k in (depth, depth + 1)]))
        nodes = saved(occupied(further.withColumn("path", branches)), "nodes")
        small.append(nodes.where(F.col("n") <= TASK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)
        for table in whole_groups(batches, "path"):
            ids, tokens = table["node"].to_numpy(), np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint32).reshape(-1, TOKENS)
            bounds = group_bounds(table["path"].to_numpy())
            found: list[np.ndarray] = []
            for a, b in zip(bounds, bounds[1:]):
                rows = np.arange(a, b)
                if len(rows) > LEAF:
                    # Of two sets of equal size, a share x of each is x / (2 - x) of their union.
                    links = connect(list(tokens[rows] | columns), np.arange(len(rows)), 100 * least / (2 - least))
                    found.append(ids[rows[np.array(links, np.int64).reshape(-1, 2)]])
                    continue
                alike = (tokens[rows, None] == tokens[None, rows]).mean(2) >= least
                group = np.arange(len(rows))
                for i in range(len(rows)):
                    for j in np.flatnonzero(alike[i, :i]):
                        if group[i] != group[j]:
                            group[group == group[i]] = group[j]
                            found.append(ids[rows[[i, j]]][None])
            pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    dealt = reduce(DataFrame.unionByName, [x.select("path", "node", "tokens") for x in small]).repartition("path").sortWithinPartitions("path")
    return reduce(DataFrame.union, links, dealt.mapInArrow(run, "a long, b long"))


def connect(sets: list[np.ndarray], group: np.ndarray, percent: float) -> list[tuple[int, int]]:
    """Links that connect all sets with ``100 * intersection >= percent * union``, given those in one ``group`` are connected.

    A set is held against all others at once, by an index of shingles. Of the largest group, not all need be:
    any pair of sets that aren't both in it has one set that is held against all.
    """
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    links, group, done = [], group.copy(), set()

    def hold(i: int) -> None:
        done.add(i)
        low, high = np.searchsorted(every, sets[i]), np.searchsorted(every, sets[i], side="right")
        n = high - low
        shared = np.bincount(owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))

    for i in range(min(4, len(sets) - 1)):
        hold(i)
    _, first, count = np.unique(group, return_index=True, return_counts=True)
    hub = first[count.argmax()]
    for i in range(len(sets)):
        if group[i] != group[hub] and i not in done:
            hold(i)
    return links


def compare(rows: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (``a, b``) that connect the similar documents of each ``part``; rows have ``part, node, label, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            ids, labels, bounds = table["node"].to_numpy(), table["label"].to_numpy(), group_bounds(table["part"].to_numpy())
            found = []
            for a, b in zip(bounds, bounds[1:]):
                sets = shingle_sets(table["text"].slice(a, b - a).combine_chunks(), width)
                found += [(ids[a + i], ids[a + j]) for i, j in connect(sets, np.unique(labels[a:b], return_inverse=True)[1], percent)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return rows.select("part", "node", "label", "text").repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long")


def apart(members: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``key`` of each text with too many shingles that no other of its component has to be similar to any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
            columns = [batch.column("component"), batch.column("key"), pa.array(sizes)]
            yield pa.record_batch([*[c.take(owner) for c in columns], pa.array(np.concatenate(sets).view(np.int64))], ["component", "key", "size", "shingle"])

    each = members.select("component", "key", "text").mapInArrow(run, "component long, key long, size long, shingle long")
    single = each.groupBy("component", "shingle").agg(F.count("*").alias("n"), F.min(F.struct("key", "size")).alias("text")).where("n = 1")
    return single.groupBy("text.key", "text.size").agg(F.count("*").alias("own")).where(f"100 * (size - own) < {percent} * size").select("key")


def exact_links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that connect the documents of each cluster (``id, component``) whose full sets are similar.

    Documents are compared within their block, and with the cluster's first block. Where a cluster has several,
    those outside its largest group so far are then compared with all others, two blocks in a task, so that no pair
    is left out. Documents with too many shingles of their own to be similar to any other are spared that.
    """
    members = sets.join(clusters, F.col("node") == F.col("id")).select("node", "component", "n_shingles")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    members = saved(members.join(texts, "node"), "members")
    everywhere = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    dealt = members.withColumn("label", F.col("node")).withColumn("block", F.explode(everywhere)).withColumn("part", F.xxhash64("component", "block"))
    links = saved(compare(dealt, percent, width), "links")
    cut = members.where("blocks > 1").drop("blocks", "block")
    if cut.isEmpty():
        return links
    labels = components(links).select(F.col("id").alias("node"), F.col("component").alias("label"))
    cut = cut.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    counts = cut.groupBy("component", "label").agg(F.count("*").alias("n"))
    largest = counts.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    cut = saved(cut.join(largest, "component").withColumn("outside", F.col("label") != F.col("largest")).withColumn("key", F.xxhash64("node", "text")), "cut")
    if cut.isEmpty():
        return links
    cut = cut.join(apart(cut, percent, width), "key", "left_anti")
    return links.union(compare(pairs_of_blocks(saved(cut, "cut")), percent, width))


def pairs_of_blocks(rows: DataFrame) -> DataFrame:
    """Deal the rows of each component so that each one ``outside`` meets all others, with two blocks in a ``part``."""
    size = lambda which: F.ceil(F.sum(F.when(which, F.col("n_shingles")).otherwise(0)) / BLOCK)
    blocks = rows.groupBy("component").agg(size(F.col("outside")).alias("outer"), size(~F.col("outside")).alias("inner")).where("outer > 0")
    block = "if(outside, pmod(xxhash64(node), outer), outer + pmod(xxhash64(node), inner))"
    partners = "sequence(0L, if(outside, outer + inner, outer) - 1)"
    dealt = rows.join(blocks, "component").withColumn("block", F.expr(block)).withColumn("partner", F.explode(F.expr(partners)))
    return dealt.withColumn("part", F.xxhash64("component", F.least("block", "partner"), F.greatest("block", "partner")))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, trees: int = 8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents are linked if ``100 * intersection >= percent * union`` of their sets of ``width``-word
    shingles. A text of fewer words has its whole sequence as one shingle; one without words is linked with
    nothing. ``component_id`` is the smallest id reachable by links, and its document is the one ``kept``.
    Repeated rows are judged alike. Rows without an id are kept, with a null component.

    A linked pair goes unseen only if it meets in no tree or if its sketches differ by 4.5 standard deviations more
    than its sets. For a pair at 80%, the first happens to about 1 in 400,000, and to 1 in 65,000 where each token
    they share is common to more than TASK documents.
    """
    share = percent / 100
    least = share - 4.5 * (share * (1 - share) / TOKENS) ** 0.5
    sketches = saved(sketch(docs, width), "sketches")
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = saved(some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"), F.min("tokens").alias("tokens")), "sets")
    clusters = components(similar_sketches(sets, least, trees))
    found = components(exact_links(docs, sets, clusters, percent, width))
    sets = sets.select("set_a", "set_b", "node").join(found, F.col("node") == F.col("id"), "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    result = sketches.drop("tokens").join(sets, ["set_a", "set_b"], "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
    return result.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
