"""Quality rules on repetition inside a text, from a suffix array over its words.

Suffixes are ranked by prefix doubling.  The longest common prefix of
neighbours in the suffix array gives, for every position, the longest passage
from there that also occurs elsewhere in the text; together these cover what
the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitstar.llm.text import Words, text_slices

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def suffix_ranks(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of several texts at once, and the ranks after 1, 2, 4 ... words.

    ``owner`` says which text a word belongs to, in ascending order; suffixes end with their text. Positions
    with equal ranks in the k-th list share their next ``2**k`` words and are in one text. The lists end when
    all ranks differ. Each round sorts only the positions whose ranks are still shared.
    """
    n = len(words)
    ends = np.searchsorted(owner, owner, side="right")
    distinct = np.unique(words, return_inverse=True)[1]
    keys = owner * np.int64(n) + distinct
    ordered = np.sort(keys)
    rank = np.searchsorted(ordered, keys)
    levels, size = [rank.astype(np.int32)], 1
    open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(open_):
        follows = open_ + size
        second = np.where(follows < ends[open_], rank[np.minimum(follows, n - 1)] + 1, 0)
        keys = rank[open_] * np.int64(n + 1) + second
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        old, at = rank[open_], np.arange(len(open_))
        first_of = lambda x: np.maximum.accumulate(np.where(np.append(True, x[1:] != x[:-1]), at, 0))
        rank[open_] = old + first_of(keys) - first_of(old)
        levels.append(rank.astype(np.int32))
        open_ = open_[np.bincount(rank[open_], minlength=n)[rank[open_]] > 1]
        size *= 2
    return np.argsort(rank), levels


def common_prefixes(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share, by their ranks at falling powers of two."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        ranks = np.append(levels[k], -1)
        x, y = ranks[np.minimum(a + length, len(ranks) - 1)], ranks[np.minimum(b + length, len(ranks) - 1)]
        length += np.where((x == y) & (x >= 0), 1 << k, 0)
    return length


def longest_repeats(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that also occurs elsewhere in its text."""
    length = np.zeros(len(words), np.int64)
    if len(words) > 1:
        order, levels = suffix_ranks(words, owner)
        same = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
        a, b = order[same], order[same + 1]
        common = common_prefixes(a, b, levels)
        np.maximum.at(length, a, common)
        np.maximum.at(length, b, common)
    return length


def covered(length: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a recurring passage of at least ``least`` words."""
    change = np.zeros(len(length) + 1, np.int64)
    starts = np.flatnonzero(length >= least)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length[starts], -1)
    return np.cumsum(change[:-1]) > 0


def repetition_rules(docs: DataFrame, most_covered: float = 0.2, longest: int = 100, window: int = 8) -> DataFrame:
    """A row for each document with its counts and a verdict; null texts count as empty.

    ``base_failed``: fewer than 20 words, or over 30% of the words in ``window``-word windows that recur in the
    text. ``kept`` also asks that recurring passages cover at most the share ``most_covered`` of the words
    (``covered_share``) and that none has more than ``longest`` words (``longest_repeat``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 21):
            words = Words(batch.column("text"))
            n = np.diff(words.first)
            owner = np.repeat(np.arange(len(n)), n)
            length = longest_repeats(words.hashes, owner)
            total = lambda flags, first: np.diff(np.append(0, np.cumsum(flags))[first])
            characters = words.inside & ((words.data & 0xC0) != 0x80)  # first bytes of code points
            recurring = total(covered(length, window), words.first)
            most = np.zeros(len(n), np.int64)
            np.maximum.at(most, owner, np.where(length >= window, length, 0))
            lines = [[x for x in (t or "").split("\n") if x.strip(" \t\v\f\r")] for t in batch.column("text").to_pylist()]
            share = recurring / np.maximum(n, 1)
            failed = (n < 20) | (100 * recurring > 30 * n)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": n,
                "word_chars": total(characters, words.offsets), "n_symbols": total(np.isin(words.data, SYMBOLS), words.offsets),
                "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64), "n_repeat_words": recurring,
                "longest_repeat": most, "covered_share": share,
                "base_failed": failed, "kept": ~failed & (share <= most_covered) & (most <= longest),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                                    "n_repeat_words long, longest_repeat long, covered_share double, base_failed boolean, kept boolean")
