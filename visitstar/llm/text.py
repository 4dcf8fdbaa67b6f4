"""Texts as numpy arrays inside Arrow batches: slicing, words and word windows.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  Words are compared by 64-bit
hashes, so that whole slices of texts are handled without a Python loop over
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.frombuffer(b" \t\n\v\f\r", np.uint8)
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
            pa.default_memory_pool().release_unused()  # workers live on, and would hold this memory


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (and the last ends). Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[WHITE] = 0
    return codes


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (BASE, pow(BASE, -1, 2**64)))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * STEP
    values = (values ^ (values >> np.uint64(29))) * STEP
    return values ^ (values >> np.uint64(32))


class Words:
    """Words of several texts: ``hashes``, first bytes ``starts``, and ``first``, each text's first word (and the total)."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        self.data, self.offsets = utf8(column)
        values = _byte_codes(fold_case)[self.data]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        texts = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[texts] = inside[texts]
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.inside = inside
        if len(self.starts):
            up, down = _powers(max(20, int(len(values)).bit_length()))
            values *= up[: len(values)]
            self.hashes = scramble(np.add.reduceat(values, self.starts) * down[self.starts])
        else:
            self.hashes = np.empty(0, np.uint64)

    def windows(self, width: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``width`` words within one text, in order, and each text's first window.

        With ``whole_if_shorter``, a text of fewer words (but one at least) has its whole sequence as one window.
        """
        counts = np.diff(self.first)
        sizes = np.maximum(counts - width + 1, 0)
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        total = len(self.hashes)
        values = np.zeros(total, np.uint64)
        for k in range(width):
            values = values * STEP + padded[k : k + total]
        left = np.arange(total) - np.repeat(self.first[:-1], counts)
        keep = left < np.repeat(sizes, counts)
        if whole_if_shorter:
            short = np.flatnonzero((counts > 0) & (counts < width))
            own = np.zeros(len(short), np.uint64)
            for k in range(width):
                own = own * STEP + np.where(k < counts[short], padded[self.first[short] + k], np.uint64(0))
            values[self.first[short]] = own
            keep[self.first[short]] = True
            sizes[short] = 1
        return scramble(values[keep]), np.append(0, np.cumsum(sizes))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by the integer column ``key``, so that no group is cut.

    With ``most``, a group goes on in another table once it has so many rows; that begins with the last row before.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        goes_on = bool(rest) and keys[0] == rest[-1].column(key)[-1].as_py()
        if rest and (not goes_on or most and sum(x.num_rows for x in rest) >= most):
            yield pa.Table.from_batches(rest).combine_chunks()
            rest = [rest[-1].slice(rest[-1].num_rows - 1)] if goes_on else []
        if last := int(np.argmax(keys == keys[-1])):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)]).combine_chunks()
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys start, and the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
