"""Find stretches of text that repeat the same few words over and over, at any period, and collapse them.

The words are numbered and their suffixes sorted by doubling, which also names every stretch of 1, 2, 4, ...
words: equal names, equal words.  A run of period q repeats each of its blocks q words later.  So for every
block of 2^k words, at multiples of 2^k, its occurrences between 2^k and 2^(k+1) words later are looked
up: they are the smallest text places past a limit in the block's range of the suffix array, a range
successor query on a wavelet tree.  Up to two of them each give a candidate period.  Three or more form an arithmetic
progression, as the block itself repeats within; then only the occurrence whose inner repetition ends
as far behind it as the block's own can be a whole period away.  Each candidate is
extended both ways as far as words agree, which gives all runs in O(n log n), however repetitive a text is.

Words that are too rare in their document to be part of a run are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakehold.llm.common import keyed_texts
from lakehold.runtime import ship_package

TEXTS = 500  # searched at a time
_RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Stretches:
    """The suffix array of numbers whose last is unique, and names of all stretches of 2^k of them."""

    def __init__(self, x: np.ndarray):
        self.order = np.argsort(x, kind="stable")
        value = x[self.order]
        new = np.concatenate([[True], value[1:] != value[:-1]])
        slots = np.arange(len(x))
        self.names: list[np.ndarray] = []
        name, size = np.zeros(len(x), dtype=np.int32), 1
        while len(slots):
            # A name is the first slot of the suffixes that begin with the stretch.
            name = name.copy()
            name[self.order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
            self.names.append(name)
            slots = slots[~(new & np.append(new[1:], True))]
            at = self.order[slots]
            key = name[at].astype(np.int64) * len(x) + name[at + size]
            by_next = np.argsort(key, kind="stable")
            self.order[slots], key = at[by_next], key[by_next]
            new, size = np.concatenate([[True], key[1:] != key[:-1]])[:len(slots)], 2 * size

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from places a and b on are equal."""
        n = np.zeros(len(a), dtype=np.int64)
        for k, name in reversed(list(enumerate(self.names))):
            n += (name[a + n] == name[b + n]).astype(np.int64) << k
        return n

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = np.zeros(len(a), dtype=np.int64)
        for k, name in reversed(list(enumerate(self.names))):
            low = np.minimum(a, b) - n - (1 << k) >= 0
            step = np.where(low, n + (1 << k), 0)
            n += (low & (name[a - step] == name[b - step])).astype(np.int64) << k
        return n


class WaveletTree:
    """Order queries on any range of an array of numbers below its length, a bit level at a time."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(len(values).bit_length())):
            one = values >> bit & 1 == 1
            ones = np.concatenate([[0], np.cumsum(one)])
            self._levels.append((bit, ones, len(values) - ones[-1]))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range are below the limit."""
        n = np.zeros(len(low), dtype=np.int64)
        limit = np.minimum(limit, len(self._levels[0][1]) - 1)
        for bit, ones, zeros in self._levels:
            a, b, right = ones[low], ones[high], limit >> bit & 1 == 1
            n += np.where(right, high - low - b + a, 0)
            low, high = np.where(right, zeros + a, low - a), np.where(right, zeros + b, high - b)
        return n

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest value of each range, from 0."""
        out = np.zeros(len(low), dtype=np.int64)
        for bit, ones, zeros in self._levels:
            a, b = ones[low], ones[high]
            left = high - low - b + a
            right = k >= left
            out |= right.astype(np.int64) << bit
            k = np.where(right, k - left, k)
            low, high = np.where(right, zeros + a, low - a), np.where(right, zeros + b, high - b)
        return out


def periodic_runs(x: np.ndarray, repeats: int, min_length: int) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs of the numbers `x`, whose last is unique."""
    stretches = Stretches(x)
    tree = WaveletTree(stretches.order)
    found = []
    for k, name in enumerate(stretches.names):
        size = 1 << k
        block = np.arange(0, len(x), size)
        low = name[block].astype(np.int64)
        high = low + np.bincount(name)[low]
        often = high - low >= 3
        block, low, high = block[often], low[often], high[often]
        before = tree.below(low, high, block + size)
        n = tree.below(low, high, block + 2 * size) - before
        block, low, high, before, n = (v[n > 0] for v in (block, low, high, before, n))
        first = tree.smallest(low, high, before)
        second = tree.smallest(low, high, before + (n > 1))
        many = n > 2
        step = second[many] - first[many]
        ends = (stretches.equal_after(at, at + step) + at for at in (first[many], block[many]))
        period = next(ends) - next(ends)
        near = (period >= size) & (period < 2 * size)
        found += [(block[~many], first[~many] - block[~many]), (block[n == 2], second[n == 2] - block[n == 2]),
                  (block[many][near], period[near])]
    at, period = (np.concatenate(v) for v in zip(*found))
    back = stretches.equal_before(at, at + period)
    length = back + period + stretches.equal_after(at, at + period)
    runs = np.stack([at - back, length, period], axis=1)[length >= np.maximum(min_length, repeats * period)]
    # A run is also found at multiples of its period.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]


def runs_of_texts(texts: list[list[bytes]], repeats: int, min_length: int) -> np.ndarray:
    """Runs within each of some texts, whose words are counted through all of them; sorted by start, then period."""
    numbers, used = [], 0
    for words in texts:
        number = dict(zip(dict.fromkeys(words), count(used)))
        used += len(number)
        numbers.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    x = np.concatenate(numbers)
    often = np.concatenate([[False], np.bincount(x)[x] >= repeats, [False]]) if len(x) else np.zeros(2, bool)
    start, end = np.flatnonzero(often[1:] & ~often[:-1]), np.flatnonzero(often[:-1] & ~often[1:])
    start, end = start[end - start >= min_length], end[end - start >= min_length]
    if not len(start):
        return np.zeros((0, 3), dtype=np.int64)
    # Each stretch is followed by a number of its own, in place of the word that is left out there.
    size = end - start + 1
    last = np.cumsum(size) - 1
    at = np.arange(last[-1] + 1) + np.repeat(end - last, size)
    x = np.append(x, 0)[at]
    x[last] = used + np.arange(len(last))
    runs = periodic_runs(x, repeats, min_length)
    runs[:, 0] = at[runs[:, 0]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _collapsed(batches: Iterator[pa.RecordBatch], repeats: int, min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), TEXTS):
            part = batch.slice(k, TEXTS)
            texts = [(t.as_py() or b"").split() for t in part["text"]]
            begin = np.cumsum([0, *map(len, texts)])
            start, length, period = runs_of_texts(texts, repeats, min_length).T
            change = np.zeros(begin[-1] + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            keep = np.cumsum(change) == 0
            doc = np.searchsorted(begin, start, side="right") - 1
            upto = np.searchsorted(doc, np.arange(len(texts) + 1))
            for d in np.unique(doc).tolist():
                texts[d] = compress(texts[d], keep[begin[d]: begin[d + 1]].tolist())
            runs = pa.StructArray.from_arrays([pa.array(v) for v in (start - begin[doc], length, period)], ["start", "length", "period"])
            yield pa.record_batch({"doc": part["doc"], "runs": pa.ListArray.from_arrays(pa.array(upto, pa.int32()), runs),
                                   "text": pa.array(map(b" ".join, texts), pa.string())})


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = 4,
                           min_length: int = 6) -> DataFrame:
    """Find the stretches of each text that repeat their first words, and keep only those first words.

    A run is a longest stretch of at least `min_length` words in which words a period apart are equal, for the smallest
    such period, and which holds at least `repeats` periods (four or more).  Words are separated by
    ASCII white space.  Returns a row per input row: the id, `runs` (start, length and period in words, by
    start, then period) and `text`, the words left when each run keeps only its first period, joined by
    single spaces.  Null and blank texts have no runs and an empty text.  A text is held by one task, at
    some 200 bytes for each word that occurs often.
    """
    if repeats < 4:
        raise ValueError("runs need at least four repeats to be found reliably")
    ship_package(docs.sparkSession)
    return keyed_texts(docs, id_col, text_col).mapInArrow(
        partial(_collapsed, repeats=repeats, min_length=min_length),
        f"doc long, runs array<{_RUN}>, text string").withColumnRenamed("doc", id_col)
