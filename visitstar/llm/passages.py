"""Passages that several documents share, by a sparse suffix array over words.

Only suffixes at content-selected positions are retained: where the hash of a
word window is the smallest among its neighbours.  Equal passages have these
positions in equal places.  The suffixes are sorted, neighbours are compared,
and matches are extended word by word to the left and right.  As a match need
not be a neighbour, the windows around each position are then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from visitstar.llm.tables import packed, rejoined, saved
from visitstar.llm.text import STEP, Words, scramble, text_slices, whole_groups

#: Bytes of a word's hash by which matches are extended.
WIDTH = 3
#: Suffixes of one gram that are compared in one task; those of a more common gram are dealt out by their windows.
LARGE = 20_000


def minimisers(values: np.ndarray, first: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest of any ``span`` successive values of one text; of equal ones, the last."""
    if len(values) < span:
        return np.empty(0, np.int64)
    best, at, size = values, np.arange(len(values)), 1
    while size < span:  # the best of ``size`` values from each position
        step = min(size, span - size)
        later = best[step:] <= best[:-step]
        best, at, size = np.where(later, best[step:], best[:-step]), np.where(later, at[step:], at[:-step]), size + step
    ends = np.repeat(first[1:], np.diff(first))[: len(at)]
    return np.unique(at[np.arange(len(at)) + span <= ends])


def anchors(docs: DataFrame, gram: int, span: int) -> DataFrame:
    """``doc_id, pos, gram``: the retained positions and the hashes of the ``gram`` words from there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = Words(batch.column("text")).windows(gram)
            at = minimisers(values, first, span)
            owner = np.searchsorted(first, at, side="right") - 1
            yield pa.record_batch([batch.column("doc_id").take(pa.array(owner)), pa.array((at - first[owner]).astype(np.int32)), pa.array(values[at].view(np.int64))], ["doc_id", "pos", "gram"])

    return docs.mapInArrow(run, "doc_id long, pos int, gram long")


def suffixes(marked: DataFrame, gram: int, reach: int) -> DataFrame:
    """For the anchors of each text (``places``): the ``reach`` words after the gram, and before it in backward order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, places = Words(batch.column("text")), batch.column("places")
            owner = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            places = places.flatten()
            pos, grams = places.field("pos").to_numpy(), places.field("gram").to_numpy()
            start, end = words.first[owner], words.first[owner + 1]
            codes = np.append(words.hashes, np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :WIDTH]

            def around(at: np.ndarray) -> pa.Array:
                inside = (at >= start[:, None]) & (at < end[:, None])
                data = codes[np.where(inside, at, len(codes) - 1)].tobytes()
                return pa.FixedSizeBinaryArray.from_buffers(pa.binary(reach * WIDTH), len(at), [None, pa.py_buffer(data)]).cast(pa.binary())

            middle = (start + pos)[:, None]
            yield pa.record_batch([pa.array(grams), batch.column("doc_id").take(pa.array(owner)), pa.array(pos), pa.array((end - start - pos - gram).astype(np.int32)),
                                   around(middle + gram + np.arange(reach)), around(middle - 1 - np.arange(reach))], ["gram", "doc_id", "pos", "rest", "after", "before"])

    return marked.mapInArrow(run, "gram long, doc_id long, pos int, rest int, after binary, before binary")


def match_neighbours(rows: DataFrame, reach: int, order: list[str], *also: str) -> DataFrame:
    """Compare neighbours among the suffixes of each gram: a row for each, with what it shares with an earlier document.

    Where neighbours match one after the other, all are held against the first document among them. ``source``
    is null for suffixes without a match in an earlier document; ``start`` and ``stop`` bound the match.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram", most=50_000):
            n = table.num_rows
            grams, docs, pos, rest = (table[c].to_numpy() for c in ("gram", "doc_id", "pos", "rest"))
            after, before = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint8).reshape(n, reach, WIDTH) for c in ("after", "before"))

            def shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                length = lambda x: np.argmax(np.append((x[a] != x[b]).any(2), np.ones((len(a), 1), bool), 1), 1)
                left, right = np.minimum(length(before), pos[a]), np.minimum(length(after), rest[a])
                return left, np.where(grams[a] == grams[b], right, -reach - 1)

            each = np.arange(n)
            previous = np.maximum(each - 1, 0)
            left, right = shared(each, previous)
            chained = (left + right >= reach) & (each > 0)
            chain = np.cumsum(~chained) - 1
            by_age = np.lexsort((pos, docs, chain))
            source = by_age[np.searchsorted(chain[by_age], np.arange(chain[-1] + 1))][chain]
            far_left, far_right = shared(each, source)
            # Too little in common with the first: take the neighbour.
            near = far_left + far_right < reach
            source, left, right = np.where(near, previous, source), np.where(near, left, far_left), np.where(near, right, far_right)
            found = (left + right >= reach) & (docs[source] < docs)
            yield pa.record_batch([*[table[c].combine_chunks() for c in names], pa.array(docs[source], mask=~found), pa.array((pos - left).astype(np.int32)), pa.array(right.astype(np.int32))],
                                  [*names, "source", "start", "more"])

    names = ["gram", "doc_id", "pos", "rest", "after", "before"]
    dealt = rows.select(*names, *also).repartition("gram", *also).sortWithinPartitions("gram", *also, *order, "doc_id", "pos").select(*names)
    return dealt.mapInArrow(run, "gram long, doc_id long, pos int, rest int, after binary, before binary, source long, start int, more int")


def match_windows(rows: DataFrame, gram: int, reach: int) -> DataFrame:
    """``doc_id, start, stop, source`` for each suffix of which a window of ``gram + reach`` words is in an earlier document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram"):
            n = table.num_rows
            grams, docs, pos, rest = (table[c].to_numpy() for c in ("gram", "doc_id", "pos", "rest"))

            def heads(column: str) -> np.ndarray:
                """Hashes of the first 0, 1, ... ``reach`` words."""
                codes = np.frombuffer(b"".join(table[column].to_pylist()), np.uint8).reshape(n, reach, WIDTH).astype(np.uint64)
                codes = sum(codes[:, :, k] << np.uint64(8 * k) for k in range(WIDTH))
                found = [np.zeros(n, np.uint64)]
                for k in range(reach):
                    found.append(scramble(found[-1] * STEP + codes[:, k] + np.uint64(1)))
                return np.stack(found, 1)

            left = np.arange(reach + 1)
            windows = scramble(scramble(heads("before") + grams.view(np.uint64)[:, None]) * STEP + heads("after")[:, ::-1])
            row, left = np.nonzero((left <= pos[:, None]) & (reach - left <= rest[:, None]))
            windows = windows[row, left]
            order = np.lexsort((docs[row], windows))
            row, left, windows = row[order], left[order], windows[order]
            new = np.append(True, windows[1:] != windows[:-1])[: len(windows)]
            source = docs[row[np.flatnonzero(new)]][np.cumsum(new) - 1]
            some = source < docs[row]
            row, left, source = row[some], left[some], source[some]
            # All windows of a suffix contain its gram, so together they are one passage.
            start, stop, first = np.full(n, np.iinfo(np.int32).max), np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
            np.minimum.at(start, row, pos[row] - left)
            np.maximum.at(stop, row, pos[row] - left + gram + reach)
            np.minimum.at(first, row, source)
            some = np.flatnonzero(stop)
            yield pa.record_batch([pa.array(docs[some]), pa.array(start[some].astype(np.int32)), pa.array(stop[some].astype(np.int32)), pa.array(first[some])], ["doc_id", "start", "stop", "source"])

    names = ["gram", "doc_id", "pos", "rest", "before", "after"]
    # Saved, so that Spark knows their sizes: if small, they are joined without a shuffle by what is common.
    common = saved(rows.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > LARGE).select("gram"), "common")
    small = rows.join(common, "gram", "left_anti").select(names).repartition("gram").sortWithinPartitions("gram")
    found = small.mapInArrow(run, "doc_id long, start int, stop int, source long")
    if common.isEmpty():
        return found
    window = F.expr(f"xxhash64(gram, left, substring(before, 1, {WIDTH} * left), substring(after, 1, {WIDTH} * ({reach} - left)))")
    each = rows.join(common, "gram").withColumn("left", F.explode(F.sequence(F.lit(0), F.lit(reach)))).where(f"left <= pos and {reach} - left <= rest")
    each = each.select(window.alias("window"), "doc_id", (F.col("pos") - F.col("left")).alias("start"))
    earliest = each.groupBy("window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    earliest = saved(earliest.select("window", "source"), "earliest")
    return found.union(each.join(earliest, "window").where("source < doc_id").select("doc_id", "start", F.col("start") + gram + reach, "source"))


def shared_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that also occur in an earlier document (one with a smaller ``doc_id``).

    A row for each passage of a document: ``doc_id, start, stop`` (words, from 0, ``stop`` excluded) and
    ``first_doc_id``, an earlier document that has (a part of) it. Words are compared as they are. Documents
    without such a passage have no row, nor do those without an id. The first document with a passage is never
    listed for it, so cutting all passages out leaves each text in one place.
    """
    gram = -(-3 * least // 5) + 1
    span = least - gram + 1  # successive grams of a passage of the least length: one is an anchor
    reach = span - 1
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = anchors(texts, gram, span)
    common = found.groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("gram")
    places = rejoined(found, common, "gram").groupBy("doc_id").agg(F.collect_set(F.struct("pos", "gram")).alias("places"))
    rows = suffixes(texts.join(places, "doc_id"), gram, reach)
    # A gram that many documents share is dealt out at first.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(64)).cast("int")
    first = saved(match_neighbours(rows.withColumn("share", share), reach, ["after"], "share"), "suffixes")
    spans = first.where("source is not null").select("doc_id", "start", (F.col("pos") + gram + F.col("more")).alias("stop"), "source")
    spans = spans.union(match_windows(first.drop("source", "start", "more"), gram, reach))
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (reached.isNull() | (F.col("start") > reached)).cast("int"))
    spans = spans.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("source").alias("first_doc_id")).drop("passage")


def without_shared_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """``docs`` with the shared passages cut out of all documents but the first that has them.

    Documents of which nothing is left are dropped; those without such passages stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, texts = None, batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    words = words or Words(batch.column("text"))
                    end = words.offsets[i + 1]
                    starts = np.append(words.starts[words.first[i] : words.first[i + 1]], end)
                    last, kept, at = len(starts) - 1, [], words.offsets[i]
                    for span in sorted(spans, key=lambda x: x["start"]):
                        kept.append(words.data[at : starts[min(span["start"], last)]].tobytes())
                        at = starts[min(span["stop"], last)]
                    texts[i] = b"".join([*kept, words.data[at:end].tobytes()]).decode()
            gone = [bool(spans) and not text.strip() for spans, text in zip(batch.column("spans").to_pylist(), texts)]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string()), pa.array(gone)], ["row", "text", "gone"])

    rows, whole = packed(docs, "doc_id", "text")
    spans = shared_passages(docs, least).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = rows.join(spans, "doc_id", "left").select(F.struct("doc_id", "others").alias("row"), "text", "spans")
    kind = StructType([rows.schema["row"], StructField("text", StringType()), StructField("gone", BooleanType())])
    cut = rows.mapInArrow(run, kind).where("not gone")
    return whole(cut.select("row.*", "text"))
