"""Byte-level BPE: texts to token ids and back, for rank files in tiktoken's format.

Each task holds the vocabulary and the merge table in an in-process DuckDB.
The pieces that the split pattern finds are encoded by a recursive query: a
row for each token position joins the merge table, and each round contracts
every piece's leftmost pair of lowest rank, until no pair is left.  Decoding
joins ids to their bytes and puts these together in order.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from visitstar.llm.text import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space. Where a text is cut between a word and the space before the next, no piece is cut.
SPACE = "\t-\r \x85\xa0  -     　"
UNITS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Longer pieces (in bytes, at most 256) are contracted with a heap, as one round for each pair would take quadratic time.
LONG_PIECE = 256
#: Units, and pieces, whose ids a task remembers; when there are more, it starts anew.
REMEMBERED = 500_000
#: Pieces in one query.
AT_ONCE = 20_000

# positions: piece << 8 | position in the piece, token. The lowest (rank, position) of a piece's pairs is contracted:
# the left half becomes the merged token, whose id is its rank, and the right half goes.
ENCODE = """
WITH RECURSIVE state AS (
    SELECT place, token, 0::SMALLINT AS round FROM positions
    UNION ALL
    SELECT place, CASE WHEN place & 255 = best & 255 THEN best >> 8 ELSE token END, (round + 1)::SMALLINT
    FROM state JOIN (
        SELECT place >> 8 AS piece, min(pair) AS best, arg_min(after, pair) AS gone
        FROM (
            SELECT place, after, (merged << 8) + (place & 255) AS pair
            FROM (SELECT place, token, lead(place) OVER (ORDER BY place) AS after, lead(token) OVER (ORDER BY place) AS next FROM state)
            JOIN merges ON token = first_token AND next = second_token
            WHERE place >> 8 = after >> 8
        )
        GROUP BY 1
    ) ON place >> 8 = piece
    WHERE place <> gone
)
SELECT list(token ORDER BY place) AS tokens
FROM state JOIN (SELECT place >> 8 AS piece, max(round) AS round FROM state GROUP BY 1) last
ON place >> 8 = piece AND state.round = last.round
GROUP BY piece ORDER BY piece
"""

DECODE = "SELECT string_agg(bytes, '' ORDER BY place) AS decoded FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text"


def read_ranks(df: DataFrame) -> dict[bytes, int]:
    """Ranks by token from the lines (base64 token, rank) of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (row.value.split() for row in df.collect() if row.value.strip())}


class Codec:
    """Encodes and decodes within one task."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known, self.ids = ranks, {}, {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces = regex.compile(PATTERN)
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._table("merges", first_token=first, second_token=second, merged=merged)
        # A character for each byte, as tokens may hold parts of a character.
        self._table("vocabulary", token=np.fromiter(ranks.values(), np.int32), bytes=[t.decode("latin-1") for t in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, table: pa.Table) -> pa.ChunkedArray:
        self.db.register(name, table)
        out = self.db.sql(sql).to_arrow_table().column(0)
        self.db.unregister(name)
        return out

    def _contract(self, piece: bytes) -> list[int]:
        """The ids of a long piece: the same contractions, with a heap of pairs."""
        ends = list(range(1, len(piece) + 1))
        back = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := ends[i]) < len(piece) and (rank := self.ranks.get(piece[i : ends[j]])) is not None:
                heapq.heappush(heap, (rank, i, j, ends[j]))

        for i in range(len(piece) - 1):
            offer(i)
        while heap:
            _, i, j, end = heapq.heappop(heap)
            if ends[i] == j and ends[j] == end:  # both halves are still as they were
                ends[i], ends[j] = end, -1
                if end < len(piece):
                    back[end] = i
                offer(back[i])
                offer(i)
        out, i = [], 0
        while i < len(piece):
            out.append(self.ranks[piece[i : ends[i]]])
            i = ends[i]
        return out

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        before = np.cumsum(sizes, dtype=np.int32) - sizes
        place = np.arange(len(data), dtype=np.int32) + np.repeat((np.arange(len(pieces), dtype=np.int32) << 8) - before, sizes)
        lists = self._query(ENCODE, "positions", pa.table({"place": place, "token": self.bytes[data]})).combine_chunks()
        ids, ends = lists.values.to_numpy().astype(np.int32).tobytes(), (lists.offsets.to_numpy() * 4).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, units: list[str]) -> None:
        """Remember the ids (as bytes) of units not met before, and those of their pieces."""
        parts = [[p.encode() for p in own] for own in map(self.pieces.findall, units)]
        new = {p for own in parts for p in own}.difference(self.ids)
        if len(self.ids) + len(new) > REMEMBERED:
            self.ids.clear()
            new = {p for own in parts for p in own}
        ids = self.ids
        ids |= {p: np.int32(self.ranks[p]).tobytes() for p in new if p in self.ranks}
        ids |= {p: np.array(self._contract(p), np.int32).tobytes() for p in new if len(p) > LONG_PIECE and p not in ids}
        rest = sorted(new.difference(ids), key=len)  # those of equal length need about as many rounds
        for start in range(0, len(rest), AT_ONCE):
            some = rest[start : start + AT_ONCE]
            ids.update(zip(some, self._encode_pieces(some)))
        self.known.update(zip(units, [ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own]) for own in parts]))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        units = [UNITS.findall(text or "") for text in texts]
        every = set().union(*units)
        if len(self.known) + len(every) > REMEMBERED:
            self.known.clear()
        if new := every.difference(self.known):
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in units]

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        sizes = tokens.value_lengths().fill_null(0).to_numpy()
        out = [b""] * len(tokens)
        ids = tokens.flatten().to_numpy()
        table = pa.table({"text": np.repeat(np.arange(len(sizes)), sizes), "place": np.arange(len(ids)), "token": ids})
        for i, text in zip(np.flatnonzero(sizes), self._query(DECODE, "ids", table).to_pylist()):
            out[i] = text.encode("latin-1")
        return out


def encoded(codec: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=1 << 20):
        ids = codec.encode(batch.column("text").to_pylist())
        offsets = np.cumsum([0, *map(len, ids)])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
        yield pa.record_batch([batch.column("key"), lists], ["key", "tokens"])


def decoded(codec: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        ends = np.cumsum(whole.column("tokens").value_lengths().fill_null(0).to_numpy())
        start = 0
        while start < whole.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 200_000, side="right")))
            batch = whole.slice(start, stop - start)
            yield pa.record_batch([*batch.columns, pa.array(codec.decode(batch.column("tokens")), pa.binary())], ["key", "tokens", "decoded"])
            start = stop
            pa.default_memory_pool().release_unused()


class BytePairs:
    """Encodes and decodes the texts of a DataFrame with the ranks in a tiktoken file.

    A vocabulary file has a bounded size (some 50,000 to 200,000 tokens), so its ranks are broadcast. Each task
    makes a codec from them and lets it go at its end.
    """

    def __init__(self, spark, path: str):
        self.ranks = spark.sparkContext.broadcast(read_ranks(spark.read.text(path)))

    def _run(self, rows: DataFrame, key: str, out: str, *steps) -> DataFrame:
        ranks = self.ranks

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = Codec(ranks.value)
            for step in steps:
                batches = step(codec, batches)
            return batches

        kind = rows.schema["key"].dataType.simpleString()
        return rows.mapInArrow(run, f"key {kind}, {out}").withColumnRenamed("key", key)

    def encode(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Each row's key and ``tokens``; null and empty texts give an empty array. Repeated rows stay."""
        return self._run(docs.select(docs[key].alias("key"), docs[text].alias("text")), key, "tokens array<int>", encoded)

    def decode(self, rows: DataFrame, key: str = "doc_id") -> DataFrame:
        """Each row's key, ``tokens`` and ``decoded``, the bytes that the ids stand for."""
        return self._run(rows.select(rows[key].alias("key"), "tokens"), key, "tokens array<int>, decoded binary", decoded)

    def round_trip(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """What ``decode`` gives for what ``encode`` gives, in one pass."""
        return self._run(docs.select(docs[key].alias("key"), docs[text].alias("text")), key, "tokens array<int>, decoded binary", encoded, decoded)
