"""Delete passages that repeat across or within documents, found by winnowing.

A passage is a stretch of `min_words` words or more, wherever in its lines it begins and ends.  Every
stretch of exactly `min_words` words is a window, and the smallest hash among its short word runs is its
fingerprint.  Neighbouring windows mostly share their fingerprint; only such groups of windows are
stored, about one for every 18 words.  Equal windows have equal fingerprints, so a window
can only repeat in groups of the same fingerprint.

Groups with equal words are compared first, each with the earliest one.  Where different groups share a
fingerprint, their windows are compared one by one, again each with the earliest equal one, which
extends a match word by word until the texts differ.  Later occurrences go, the earliest one stays.  A
very common passage costs one comparison per occurrence, never one per pair.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm.common import mixed, saved, with_value, word_hashes
from lakehold.runtime import delete_created, new_workspace, ship_package

SHORT = 16  # words of the runs that fingerprints are chosen from
FEW = 4  # words that different lines may share by chance
_BASE = 0x9E3779B97F4A7C15
_FOUND = {"doc": pa.int64(), "text_hash": pa.int64(), "start": pa.int32(), "stop": pa.int32(),
          "fingerprint": pa.int64(), "high": pa.int64(), "low": pa.int64()}
_FOUND_SQL = "doc long, text_hash long, start int, stop int, fingerprint long, high long, low long"
_RUNS = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _run_hashes(h: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function for the hashes of the word runs from `start` to before `stop`."""
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * _powers(_BASE, len(h)), dtype=np.uint64)])
    back = _powers(pow(_BASE, -1, 1 << 64), len(h))
    return lambda start, stop: mixed((upto[stop] - upto[start]) * back[start])


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:len(x) - (width - size)], x[width - size:])


def windows(text: bytes | None, min_words: int, within: list[dict] | None = None) -> list[np.ndarray]:
    """First word, last word, fingerprint and 128-bit content hash of each group of windows of a text.

    With `within`, a list of word spans, those of every single window inside these spans.
    """
    h = word_hashes((text or b"").split())
    n = len(h) - min_words + 1
    if n < 1:
        return [np.zeros(0, np.int64)] * 5
    run, other = _run_hashes(h), _run_hashes(mixed(h ^ np.uint64(_BASE)))
    short = min(SHORT, min_words)
    begins = np.arange(len(h) - short + 1)
    prints = _smallest(run(begins, begins + short), min_words - short + 1)
    if within is None:
        start = np.concatenate([[0], np.flatnonzero(prints[1:] != prints[:-1]) + 1])
        stop = np.append(start[1:], n) - 1 + min_words
    else:
        start = np.unique(np.concatenate([np.arange(s["start"], s["stop"] - min_words + 2) for s in within]))
        stop = start + min_words
    return [start, stop - 1, *(x.view(np.int64) for x in (prints[start], run(start, stop), other(start, stop)))]


def _table(batch: pa.RecordBatch, rows: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Window groups as a table; each of `rows` has the place of its text in the batch first."""
    text, *found = (np.concatenate(c) for c in zip(*rows))
    own = [batch[name].take(pa.array(text)) for name in ("doc", "text_hash")]
    return pa.record_batch([*own, *(pa.array(c, t, safe=False) for c, t in zip(found, list(_FOUND.values())[2:]))], names=list(_FOUND))


def _all_windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch["spans"].to_pylist() if "spans" in batch.schema.names else [None] * len(batch)
        rows, size = [], 0
        for k, (text, within) in enumerate(zip(batch["text"], spans)):
            found = windows(text.as_py(), min_words, within)
            rows.append([np.full(len(found[0]), k), *found])
            size += len(found[0])
            if size > 100_000 or k == len(batch) - 1:
                yield _table(batch, rows)
                rows, size = [], 0


def _repeated(found: DataFrame, key: str, work: str) -> DataFrame:
    """The rows whose key occurs more than once; `found` is stored only until they are."""
    found = saved(found, f"{work}/all-{key}")
    often = saved(found.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), f"{work}/often-{key}")
    rows = saved(found.join(often, key).select(found.columns), f"{work}/repeated-{key}")
    delete_created(found.sparkSession, f"{work}/all-{key}")
    return rows


def _earliest(found: DataFrame, path: str) -> DataFrame:
    """The earliest occurrence of every content, and how many there are."""
    place = F.struct(F.col("doc").isNull().alias("last"), "doc", "text_hash", "start", "stop")
    return saved(found.groupBy("high", "low").agg(F.min(place).alias("earliest"), F.count("*").alias("n"),
                                                  F.min("fingerprint").alias("fingerprint")), path)


def _later(found: DataFrame, earliest: DataFrame) -> DataFrame:
    same = F.col("doc").eqNullSafe(F.col("earliest.doc")) & (F.col("text_hash") == F.col("earliest.text_hash")) & (
        F.col("start") == F.col("earliest.start"))
    often = earliest.where("n > 1").select("high", "low", "earliest")
    return found.join(often, ["high", "low"]).where(~same).select("doc", "text_hash", "start", "stop")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Word spans that repeat earlier ones: (doc, text_hash, runs), a row per text that has any.

    `runs` holds (start, stop), both ends included, words from 0; they can overlap.  Earlier means the smaller
    id, then the earlier word.  Rows without an id come last.
    """
    work = new_workspace(docs.sparkSession, "repeated-runs")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).cast("binary").alias("text"))
    search = partial(_all_windows, min_words=min_words)
    groups = _repeated(texts.mapInArrow(search, _FOUND_SQL), "fingerprint", work)
    first_groups = _earliest(groups, f"{work}/first-groups")
    # Groups that differ but share a fingerprint may have some windows in common.
    kinds = saved(first_groups.groupBy("fingerprint").agg(F.count("*").alias("kinds")).where("kinds > 1"), f"{work}/kinds")
    spans = (first_groups.join(kinds, "fingerprint").groupBy(F.col("earliest.doc").alias("of_doc"), F.col("earliest.text_hash").alias("of_text"))
             .agg(F.collect_list(F.struct("earliest.start", "earliest.stop")).alias("spans")))
    opened = texts.join(spans, F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")))
    windows = _repeated(opened.select("doc", "text_hash", "text", "spans").mapInArrow(search, _FOUND_SQL), "high", work)
    later = _later(groups, first_groups).unionAll(_later(windows, _earliest(windows, f"{work}/first-windows")))
    return saved(later.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("runs")), f"{work}/runs")


def without_runs(text: bytes, runs: list[dict], min_words: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without its repeated word spans, and the spans that went, joined where they touch.

    Lines that lose all their words go whole; the words left of a line stay on their line.  Where a span of
    several lines ends with just a few words of a line that goes on differently, that line stays
    whole: many lines begin or end with the same word by chance.
    """
    joined: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in runs):
        if joined and start <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], stop)
        else:
            joined.append([start, stop])
    words = [m.span() for m in re.finditer(rb"\S+", text)]
    line = np.searchsorted([m.start() for m in re.finditer(rb"\n", text)], [start for start, _ in words])
    few = min(FEW, (min_words + 1) // 2)
    kept, gone, at = [], [], 0
    for a, b in joined:
        if line[a] != line[b]:
            after, before = int(np.searchsorted(line, line[a], "right")), int(np.searchsorted(line, line[b]))
            if a and line[a - 1] == line[a] and after - a < few:
                a = after
            if b + 1 < len(words) and line[b + 1] == line[b] and b + 1 - before < few:
                b = before - 1
        gone.append((a, b))
        opens = a == 0 or line[a - 1] != line[a]
        closes = b + 1 == len(words) or line[b + 1] != line[b]
        if opens and closes:
            start, stop = text.rfind(b"\n", 0, words[a][0]) + 1, text.find(b"\n", words[b][1]) + 1
            if not stop:
                start, stop = max(start - 1, 0), len(text)
        elif closes:
            start, stop = words[a - 1][1], words[b][1]
        else:
            start, stop = words[a][0], words[b + 1][0]
        if not opens and not closes and line[a] != line[b]:
            kept += [text[at:words[a - 1][1]], b"\n"]
        else:
            kept.append(text[at:max(start, at)])
        at = stop
    return b"".join([*kept, text[at:]]), gone


def _cut(min_words: int) -> Callable[..., Column]:
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = [without_runs(t.as_py().encode(), r.as_py(), min_words) if r.is_valid else (None, None)
               for t, r in zip(texts, runs)]
        spans = [None if gone is None else [{"start": a, "stop": b} for a, b in gone] for _, gone in out]
        left = pa.array([None if t is None else t.decode() for t, _ in out], pa.string())
        return pa.StructArray.from_arrays([left, pa.array(spans, _RUNS)], names=["text", "runs"])

    return F.arrow_udf(cut, "text string, runs array<struct<start: int, stop: int>>")


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_words: int = 50) -> DataFrame:
    """The documents without later repeats of passages of at least `min_words` words.

    All rows and columns stay.  `removed_runs` is added (and replaces a column of that name): an array
    of the (start, stop) word numbers that went, null where nothing did.  A text that only repeats
    earlier ones becomes empty; null texts stay null.  Rows that repeat both id and text count as
    one occurrence.
    """
    ship_package(docs.sparkSession)
    runs = repeated_runs(docs, id_col, text_col, min_words)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].cast("long").alias("own_doc"),
                       F.xxhash64(docs[text_col]).alias("own_text"))
    joined = rows.join(runs, F.col("own_doc").eqNullSafe(F.col("doc")) & (F.col("own_text") == F.col("text_hash")), "left")
    text = F.col("row")[text_col]
    done = with_value(joined, "cut", _cut(min_words)(F.when(F.col("runs").isNotNull(), text), F.col("runs")))
    left = F.when(F.col("runs").isNull(), text).otherwise(F.col("cut.text"))
    return done.select(*[(left if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_runs"],
                       F.col("cut.runs").alias("removed_runs"))
